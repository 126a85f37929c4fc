"""Feature recipes for the construction-cost task.

Fixed encodings (Yes/No indicators and ordered text scales) and the named
recipes built from them. Every learned step is fitted on the training rows
it is given and applied to other tables, so inside cross-validation the
statistics come from the training folds only.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import log1p_safe, nan_to_null, safe_ratio
from tabforge.functions.features import leading_code, quarter_digit, row_sum, threshold_flag
from tabforge.operators.encode import group_target_stats, indicator, label_encode, ordinal
from tabforge.sources.tables import COST_ID, COST_TARGET

# Yes/No columns and the names of their 0/1 indicators.
YES_NO = {
    "access_to_airport": "access_to_airport_enc",
    "access_to_port": "access_to_port_enc",
    "access_to_highway": "access_to_highway_enc",
    "access_to_railway": "access_to_railway_enc",
    "developed_country": "developed_country_enc",
    "landlocked": "landlocked_enc",
    "flood_risk_class": "flood_risk_enc",
}
ACCESS_COLUMNS = ["access_to_airport", "access_to_port", "access_to_highway", "access_to_railway"]

# Ordered text scales (exact text) with the code each level gets.
SEISMIC_SCALE = {"Low": 0, "Moderate": 1, "High": 2, "Very High": 3}
INCOME_SCALE = {"Low income": 0, "Lower-middle income": 1, "Upper-middle income": 2, "High income": 3}
WIND_SCALE = {"Very Low": 0, "Low": 1, "Moderate": 2, "High": 3, "Very High": 4}
CLIMATE_SCALE = {"Af": 0, "Am": 1, "Aw": 2, "Cfa": 3, "Cfb": 4, "Cwa": 5, "Dfa": 6}
# The 1-to-5 risk score used for row totals (unmapped and NULL score 3).
RISK_SCORE = {"Very Low": 1, "Low": 2, "Moderate": 3, "High": 4, "Very High": 5}

# Output column -> (input column, scale, default).
ORDINALS = {
    "seismic_hazard_enc": ("seismic_hazard_zone", SEISMIC_SCALE, 1),
    "economic_class_enc": ("region_economic_classification", INCOME_SCALE, 1),
    "cyclone_risk_enc": ("tropical_cyclone_wind_risk", WIND_SCALE, 1),
    "tornado_risk_enc": ("tornadoes_wind_risk", WIND_SCALE, 0),
    "climate_enc": ("koppen_climate_zone", CLIMATE_SCALE, 0),
}

NUMERIC = ["year", "deflated_gdp_usd", "us_cpi", "straight_distance_to_capital_km"]
NOT_FEATURES = {COST_ID, COST_TARGET, "split", "fold", "sentinel2_tiff_file_name", "viirs_tiff_file_name"}


def indicator_columns(df: DataFrame) -> DataFrame:
    new = {out: indicator(src) for src, out in YES_NO.items() if src in df.columns}
    if "country" in df.columns:
        new["is_japan"] = indicator("country", "Japan")
        new["is_philippines"] = indicator("country", "Philippines")
    return df.withColumns(new)


def ordinal_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {out: ordinal(src, scale, default) for out, (src, scale, default) in ORDINALS.items() if src in df.columns}
    )


def economic_columns(df: DataFrame) -> DataFrame:
    gdp, cpi, dist, year = (F.col(c) for c in ("deflated_gdp_usd", "us_cpi", "straight_distance_to_capital_km", "year"))
    gdp, cpi, dist = nan_to_null(gdp), nan_to_null(cpi), nan_to_null(dist)
    return df.withColumns({
        "deflated_gdp_usd_log": log1p_safe(gdp),
        "us_cpi_log": log1p_safe(cpi),
        "distance_log": log1p_safe(dist),
        "year_offset": (year - 2019).cast("long"),
        "year_scaled": (year - 2019) / 5.0,
        "year_sq": (year * year).cast("long"),
        "gdp_billions": gdp / 1e9,
        "gdp_per_cpi": safe_ratio(gdp, cpi, 1.0),
        "near_capital": threshold_flag(dist, "lt", 100),
        "very_near_capital": threshold_flag(dist, "lt", 50),
        "far_from_capital": threshold_flag(dist, "gt", 200),
    })


def score_columns(df: DataFrame) -> DataFrame:
    access = [F.when(F.col(c) == "Yes", 1).otherwise(0) for c in ACCESS_COLUMNS]
    all_present = F.greatest(*[F.col(c).isNull().cast("int") for c in ACCESS_COLUMNS]) == 0
    access_total = F.when(all_present, row_sum(access))
    risk = [ordinal(c, RISK_SCORE, 3) for c in ("tropical_cyclone_wind_risk", "tornadoes_wind_risk")]
    return df.withColumns({"access_total": access_total.cast("int"), "risk_total": row_sum(risk).cast("int")})


def place_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "quarter": quarter_digit("quarter_label"),
        "jis_code": leading_code("geolocation_name"),
    })


def base_encoded(df: DataFrame) -> DataFrame:
    """Numeric columns plus Yes/No indicators and ordinal scales (no fitted state)."""
    return ordinal_columns(indicator_columns(df))


def numeric_feature_names(df: DataFrame, exclude: set[str] = NOT_FEATURES) -> list[str]:
    from tabforge.functions.columns import numeric_columns

    return [c for c in numeric_columns(df) if c not in exclude]


@dataclass
class Recipe:
    """A named feature recipe: fixed column steps plus steps fitted on training rows."""

    name: str
    steps: list = field(default_factory=list)      # fixed DataFrame -> DataFrame steps
    group_stats: bool = False                      # per-country target mean/std/count fitted on train
    label_codes: bool = False                      # integer codes of text columns fitted on train

    def fit_transform(self, train: DataFrame, others: list[DataFrame], unsupervised: bool = True,
                      supervised: bool = True) -> tuple[DataFrame, list[DataFrame], list[str]]:
        """Apply fixed steps, fit the learned ones on ``train``; return frames and feature names.

        Unsupervised steps (fixed columns, integer codes of text) never look at
        the target, so cross-validation may fit them once on all training rows
        (``supervised=False``) and fit only the target statistics inside each
        fold (``unsupervised=False``).
        """
        frames = [train, *others]
        if unsupervised:
            for step in self.steps:
                frames = [step(f) for f in frames]
            if self.label_codes:
                text = [c for c in ("country", "geolocation_name", "koppen_climate_zone") if c in train.columns]
                frames = label_encode(frames[0], frames, text)
        if supervised and self.group_stats and "country" in train.columns:
            frames = group_target_stats(frames[0], frames, "country", COST_TARGET, stats=("mean", "std", "count"))
        feats = numeric_feature_names(frames[1] if len(frames) > 1 else frames[0])
        return frames[0], frames[1:], feats


def _gdp_billions(df):
    return df.withColumn("gdp_billions", nan_to_null(F.col("deflated_gdp_usd")) / 1e9)


# The cost models' base features: numeric columns, indicators and ordinal scales.
ENCODED = Recipe("encoded", steps=[base_encoded])
# The stacked forecast's features: ENCODED plus logs, year offset, quarter digit and place code.
STACKED = Recipe("stacked", steps=[base_encoded, economic_columns, place_columns,
                                    lambda d: d.drop("year_scaled", "year_sq", "gdp_billions", "gdp_per_cpi",
                                                     "near_capital", "very_near_capital", "far_from_capital")])
# Sweep recipes: v1 basic, v2 adds per-country target statistics, v3 adds economic features and total scores.
V1 = Recipe("v1", steps=[base_encoded, _gdp_billions], label_codes=True)
V2 = Recipe("v2", steps=[base_encoded, _gdp_billions], group_stats=True, label_codes=True)
V3 = Recipe("v3", steps=[base_encoded, economic_columns, score_columns], group_stats=True, label_codes=True)
RECIPES = {r.name: r for r in (ENCODED, STACKED, V1, V2, V3)}


def get_recipe(name: str) -> Recipe:
    try:
        return RECIPES[name]
    except KeyError:
        raise ValueError(f"unknown recipe {name!r}; choose from {sorted(RECIPES)}") from None
