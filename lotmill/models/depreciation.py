"""Per-brand price depreciation by age and mileage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    log1p,
    try_divide,
    var_pop,
    when,
    year,
)

from lotmill.functions.numbers import clip_lower

# Age and mileage are treated as collinear if one leaves less than this fraction of the other's variance unexplained.
_COLLINEARITY = 1e-12


def fit_depreciation(listings: DataFrame, min_listings: int = 30) -> DataFrame:
    """Fit a least-squares regression of log price on age at listing and mileage for each brand.

    With two predictors, the coefficients have a closed form in the covariances, so all brands are fitted in one
    aggregation without collecting their listings. Coefficients and R² are null if there is no unique solution.
    """
    observations = listings.filter(
        isnotnull("listing_date") & (col("selling_price") > 0)
    ).select(
        "brand",
        clip_lower(year("listing_date") - col("year"), 0).alias("age"),
        (col("km_driven") / 10_000).alias("km"),
        log1p("selling_price").alias("price"),
    )
    variables = ("age", "km", "price")
    # Merging partial variances adds floating-point error, so detect constants by min/max and set their variance to null.
    moments = observations.groupBy("brand").agg(
        count("*").alias("listing_count"),
        *(avg(name).alias(f"mean_{name}") for name in variables),
        *(
            when(F.min(name) < F.max(name), var_pop(name)).alias(f"var_{name}")
            for name in variables
        ),
        covar_pop("age", "km").alias("age_km"),
        covar_pop("age", "price").alias("age_price"),
        covar_pop("km", "price").alias("km_price"),
    )
    var_age, var_km, age_km, age_price, km_price = map(
        col, ("var_age", "var_km", "age_km", "age_price", "km_price")
    )
    determinant = var_age * var_km - age_km * age_km
    determinant = when(determinant > _COLLINEARITY * var_age * var_km, determinant)
    slopes = {
        "per_year": (var_km * age_price - age_km * km_price) / determinant,
        "per_10000_km": (var_age * km_price - age_km * age_price) / determinant,
    }
    age_slope, km_slope = map(col, slopes)
    fitted = moments.filter(col("listing_count") >= min_listings).withColumns(slopes)
    return fitted.select(
        "brand",
        "listing_count",
        (
            col("mean_price") - age_slope * col("mean_age") - km_slope * col("mean_km")
        ).alias("intercept"),
        *slopes,
        try_divide(age_slope * age_price + km_slope * km_price, col("var_price")).alias(
            "r2_score"
        ),
    )
