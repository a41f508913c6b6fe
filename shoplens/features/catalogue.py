"""Feature families and null statistics for the columns of the wide feature table."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, isnull

from shoplens.features.daily import (
    BASE_MEASURES,
    DATE_COL,
    MIX_PREFIXES,
    SHOP_TIMELINE,
    WARMUP_DAYS,
)
from shoplens.functions.expressions import (
    to_aliased_columns,
    percent,
    quoted,
    round_half_even,
)
from shoplens.functions.frames import create_literal_df

# Order matters: a feature belongs to the first family whose pattern matches its name.
FAMILY_PATTERNS = {
    "Product Mix": f"^({'|'.join(MIX_PREFIXES.values())}|avg_price_sold)",
    "Target & Base": f"^({'|'.join(BASE_MEASURES)})$",
    "External": "^(web_|n_active_promos|promo_rate_|total_stock_|stock_)",
    "Customer": "^(active_customers|new_signups|new_customer_ratio)",
    "Fourier": "_(sin|cos)_",
    "Rolling": "_(ma|std|min|max|cv|ewm|expanding)_",
    "Lag": f"^({'|'.join(BASE_MEASURES)})_",
    "Calendar": "^(?!season$)",
}


def feature_family(feature: str) -> str | None:
    """Return the family of a feature column, or None for the categorical ``season`` column."""
    matches = (
        name for name, pattern in FAMILY_PATTERNS.items() if re.search(pattern, feature)
    )
    return next(matches, None)


def feature_catalogue(
    features_df: DataFrame, warmup_days: int = WARMUP_DAYS
) -> DataFrame:
    """Return each feature's family, family size, and null counts overall and after warm-up."""
    feature_cols = [name for name in features_df.columns if name != DATE_COL]
    families = list(map(feature_family, feature_cols))
    family_sizes = Counter(filter(None, families))
    metadata_df = create_literal_df(
        features_df.sparkSession,
        zip(
            range(len(feature_cols)),
            feature_cols,
            families,
            map(family_sizes.get, families),
        ),
        "pos int, feature string, family string, family_size bigint",
    )
    is_after_warmup = expr(
        f"datediff({DATE_COL}, min({DATE_COL}) {SHOP_TIMELINE.whole}) > {warmup_days} AS is_kept"
    )
    null_flags = array(*(isnull(quoted(name)) for name in feature_cols)).alias("cells")
    null_counts_df = (
        features_df.select(is_after_warmup, null_flags)
        .selectExpr("is_kept", "posexplode(cells) AS (pos, is_null)")
        .groupBy("pos")
        .agg(
            *to_aliased_columns(
                null_count="count_if(is_null)",
                null_pct=round_half_even(percent("count_if(is_null)", "count(*)"), 1),
                kept_null_count="count_if(is_null AND is_kept)",
            )
        )
    )
    catalogue_df = metadata_df.join(null_counts_df, "pos", "left").drop("pos")
    return catalogue_df.fillna(0, ["null_count", "kept_null_count"])


def count_features_by_family(catalogue_df: DataFrame) -> DataFrame:
    """Count the features in each family, with a ``TOTAL`` row across all families."""
    classified_df = catalogue_df.where("family IS NOT NULL")
    exploded_df = classified_df.selectExpr("explode(array(family, 'TOTAL')) AS family")
    return exploded_df.groupBy("family").agg(*to_aliased_columns(n_features="count(*)"))
