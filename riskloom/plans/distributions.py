"""Chart-data jobs: amount and score histograms, density, box plots and correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import distributions as ops
from riskloom.operators.scoring import FLAG_QUANTILE
from riskloom.operators.stats import attach_scalars, exact_quantile
from riskloom.plans.inputs import load_clean_current_claims, load_scored_claims, with_current, with_scored


def amount_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of current claim amounts over their full range."""
    return ops.histogram(load_clean_current_claims(spark, tables_dir), "claim_amount", bins)


def _histogram_sql(source: str, value: str, bins: int, extra: str = "") -> str:
    return f""", v AS (SELECT {value} AS x FROM {source} WHERE {value} IS NOT NULL),
b0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
bw AS (SELECT lo, hi, (hi - lo) / {bins} AS w FROM b),
c AS (SELECT CAST(least(floor((x - lo) / w), {bins - 1}) AS INTEGER) AS bin, count(*) AS n FROM v, bw GROUP BY 1)
SELECT CAST(g.i AS INTEGER) AS bin, lo + g.i * w AS bin_start, lo + (g.i + 1) * w AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS bin_count{extra}
FROM bw CROSS JOIN range({bins}) g(i) LEFT JOIN c ON c.bin = g.i
WHERE lo IS NOT NULL ORDER BY 1"""


AMOUNT_HISTOGRAM_SQL = with_current(_histogram_sql("current_claims", "claim_amount", 50))


def risk_score_histogram(
    spark: SparkSession, tables_dir: str, bins: int = 60, q: float = FLAG_QUANTILE
) -> DataFrame:
    """Sixty-bin histogram of the risk score with the flagging threshold on every row."""
    scored = load_scored_claims(spark, tables_dir)
    threshold = scored.agg(exact_quantile("risk_score", q).alias("threshold"))
    return attach_scalars(ops.histogram(scored, "risk_score", bins), threshold).orderBy("bin")


RISK_SCORE_HISTOGRAM_SQL = with_scored(
    _histogram_sql(
        "scored_claims",
        "risk_score",
        60,
        ", (SELECT quantile_cont(risk_score, 0.92) FROM scored_claims) AS threshold",
    )
)


def amount_density_curve(spark: SparkSession, tables_dir: str, grid: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density of claim amounts on a 200-point grid, scaled to histogram counts."""
    return ops.density_curve(load_clean_current_claims(spark, tables_dir), "claim_amount", grid, bins)


AMOUNT_DENSITY_CURVE_SQL = with_current(
    """, v AS (SELECT claim_amount AS x FROM current_claims WHERE claim_amount IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 199 AS x, h, lo, hi FROM p, range(200) r(i))
SELECT g.point, g.x,
       ((g.hi - g.lo) / 50) / (g.h * sqrt(2 * pi())) * sum(exp(-((g.x - v.x) * (g.x - v.x)) / (2 * g.h * g.h))) AS density
FROM g, v GROUP BY g.point, g.x, g.h, g.lo, g.hi ORDER BY 1"""
)


def amount_box_stats_by_category(spark: SparkSession, tables_dir: str, whis: float = 1.5) -> DataFrame:
    """Per provider category: quartiles, whiskers and outlier count of claim amounts."""
    current = load_clean_current_claims(spark, tables_dir)
    return ops.box_stats(current, "claim_amount", "provider_category", whis).orderBy("provider_category")


_BOX_SQL = """, v AS (SELECT provider_category AS cat, claim_id, claim_amount AS x FROM current_claims
          WHERE provider_category IS NOT NULL AND claim_amount IS NOT NULL),
q AS (SELECT cat, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY cat),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lof, q3 + 1.5 * (q3 - q1) AS hif FROM q),
w AS (SELECT f.cat, min(x) FILTER (WHERE x >= lof) AS lower_whisker, max(x) FILTER (WHERE x <= hif) AS upper_whisker
      FROM v JOIN f ON v.cat = f.cat GROUP BY f.cat)"""

AMOUNT_BOX_STATS_BY_CATEGORY_SQL = with_current(
    _BOX_SQL
    + """
SELECT f.cat AS provider_category, f.n, f.q1, f.median, f.q3, f.iqr, w.lower_whisker, w.upper_whisker,
       (SELECT count(*) FROM v WHERE v.cat = f.cat AND (v.x < w.lower_whisker OR v.x > w.upper_whisker)) AS outlier_count
FROM f JOIN w ON f.cat = w.cat ORDER BY 1"""
)


def amount_box_outliers(spark: SparkSession, tables_dir: str, whis: float = 1.5) -> DataFrame:
    """The claims drawn as outlier points in the per-category amount box plot."""
    current = load_clean_current_claims(spark, tables_dir).filter(
        F.col("provider_category").isNotNull() & F.col("claim_amount").isNotNull()
    )
    whiskers = ops.box_stats(current, "claim_amount", "provider_category", whis).select(
        "provider_category", "lower_whisker", "upper_whisker"
    )
    side = F.when(F.col("claim_amount") < F.col("lower_whisker"), F.lit("low")).when(
        F.col("claim_amount") > F.col("upper_whisker"), F.lit("high")
    )
    return (
        current.join(whiskers, "provider_category")
        .withColumn("side", side)
        .filter(F.col("side").isNotNull())
        .select("claim_id", "provider_category", "claim_amount", "side")
    )


AMOUNT_BOX_OUTLIERS_SQL = with_current(
    _BOX_SQL
    + """
SELECT v.claim_id, v.cat AS provider_category, v.x AS claim_amount,
       CASE WHEN v.x < w.lower_whisker THEN 'low' ELSE 'high' END AS side
FROM v JOIN w ON v.cat = w.cat WHERE v.x < w.lower_whisker OR v.x > w.upper_whisker"""
)


def approx_amount_quartiles_by_category(
    spark: SparkSession, tables_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate quartiles of amounts per category with bounded memory (rank error ``rank_error * n``)."""
    current = load_clean_current_claims(spark, tables_dir).filter(
        F.col("provider_category").isNotNull() & F.col("claim_amount").isNotNull()
    )
    accuracy = int(round(10.0 / rank_error))  # ten times tighter than the bound asked for
    q = F.percentile_approx("claim_amount", [0.25, 0.5, 0.75], accuracy)
    return (
        current.groupBy("provider_category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "provider_category",
            "n",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
        .orderBy("provider_category")
    )


def amount_flag_correlation(spark: SparkSession, tables_dir: str, flag: str = "high_risk") -> DataFrame:
    """Pairwise Pearson correlation of claim amount, submission count and the review flag."""
    scored = load_scored_claims(spark, tables_dir)
    return ops.pairwise_correlation(scored, ["claim_amount", "submission_count", flag])


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
    am = f"CASE WHEN {b} IS NOT NULL THEN {a} END"
    bm = f"CASE WHEN {a} IS NOT NULL THEN {b} END"
    return f"covar_samp({am}, {bm}) / nullif(stddev_samp({am}) * stddev_samp({bm}), 0)"


_CORR_VARS = ["claim_amount", "submission_count", "high_risk"]

AMOUNT_FLAG_CORRELATION_SQL = with_scored(
    ", m AS (SELECT "
    + ", ".join(
        f"{_corr_sql(a, b)} AS c_{a}_{b}" for a in _CORR_VARS for b in _CORR_VARS
    )
    + " FROM (SELECT CAST(claim_amount AS DOUBLE) AS claim_amount, CAST(submission_count AS DOUBLE) AS submission_count,"
    + " CAST(high_risk AS DOUBLE) AS high_risk FROM scored_claims))\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS variable, " + ", ".join(f"c_{a}_{b} AS {b}" for b in _CORR_VARS) + " FROM m"
        for a in _CORR_VARS
    )
)
