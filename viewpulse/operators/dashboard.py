"""Dashboard reports over the cleaned mart.

"Known" means not equal to the column's fill label; comparisons are exact.
All means are unweighted means of mart rows (not weighted by views).
Group ties are broken by the group key in ascending binary order, and
top-k cuts use ``orderBy().limit()``, which plans a per-partition top-k
rather than a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.columns import BREAKDOWN_DIMENSIONS, FILL_LABELS
from viewpulse.functions.text import truncate_label
from viewpulse.functions.timestamps import parse_event_time, utc_date
from viewpulse.operators.numbering import number_rows

UNKNOWN: dict[str, str] = {**FILL_LABELS, "content_type_csv": FILL_LABELS["content_type"]}


def known(column: str) -> Column:
    """Predicate: the cleaned column holds a real value, not its fill label."""
    return F.col(column) != F.lit(UNKNOWN[column])


def known_rows(clean: DataFrame) -> DataFrame:
    """Default filter: known talent, content type, country and OS, and views > 0."""
    return clean.where(
        known("talent_name") & known("content_type_csv") & known("country_name") & known("app_os")
        & (F.col("views") > 0))


def facet_filter(rows: DataFrame, talent: str = "All", content_type: str = "All",
                 country: str = "All", os: str = "All") -> DataFrame:
    """Exact-match facet choices combined with AND; ``"All"`` turns one off."""
    for column, choice in (("talent_name", talent), ("content_type_csv", content_type),
                           ("country_name", country), ("app_os", os)):
        if choice != "All":
            rows = rows.where(F.col(column) == F.lit(choice))
    return rows


def viewed_content(rows: DataFrame) -> DataFrame:
    """Rows with views and a title (the input of content rankings and insights)."""
    return rows.where((F.col("views") > 0) & F.col("title").isNotNull())


def summary_kpis(rows: DataFrame, *periods: str) -> DataFrame:
    """Total views, distinct content, mean duration and distinct talent (exact), for each of the ``periods`` if there are any."""
    return rows.groupBy(*periods).agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("total_views"),
        F.count_distinct("content_id").alias("unique_content"),
        F.avg("avg_duration_seconds").alias("avg_duration"),
        F.count_distinct("talent_name").alias("unique_talent"),
    )


def weekly_growth(kpis: DataFrame, weeks: DataFrame) -> DataFrame:
    """Each KPI of each week beside the week before: ``week, kpi, value, previous, pct_of_previous``.

    ``weeks`` lists all weeks with events; one without KPIs counts 0, and has no mean duration.
    """
    value = lambda name: F.col(name) if name == "avg_duration" else F.coalesce(name, F.lit(0))
    names = [c for c in kpis.columns if c != "week"]
    values = weeks.join(kpis, "week", "left").select("week", *[value(n).cast("double").alias(n) for n in names]).unpivot("week", names, "kpi", "value")
    order = Window.partitionBy("kpi").orderBy("week")  # a row for each week
    before = F.when(F.lag("week").over(order) == F.date_sub("week", 7), F.lag("value").over(order))
    return values.withColumn("previous", before).withColumn("pct_of_previous", F.try_divide("value", "previous") * 100)


# Nominal sketch size for approximate distinct counts: exact below it, and a
# relative standard error of about 1/sqrt(size) above it.
SKETCH_LG_ENTRIES = 14


def summary_kpis_approx(rows: DataFrame, lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """As :func:`summary_kpis` with sketch-based distinct counts for very large marts.

    Theta sketches count exactly while the distinct count is below
    ``2**lg_entries`` and estimate within about ``3/sqrt(2**lg_entries)``
    beyond it.  Sketches merge map-side, so no distinct values shuffle.  They ignore
    empty text, hence the mark before each value.
    """
    return rows.agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("total_views"),
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), "content_id"), lg_entries)).cast("bigint").alias("unique_content"),
        F.avg("avg_duration_seconds").alias("avg_duration"),
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), "talent_name"), lg_entries)).cast("bigint").alias("unique_talent"),
    )


def talent_stats(rows: DataFrame) -> DataFrame:
    """Per known talent: total views, mean duration, distinct content count."""
    eligible = rows.where(known("talent_name") & (F.col("views") > 0))
    return eligible.groupBy("talent_name").agg(
        F.sum("views").cast("bigint").alias("total_views"),
        F.avg("avg_duration_seconds").alias("avg_duration"),
        F.count_distinct("content_id").alias("content_count"),
    )


def talent_content_count_approx(rows: DataFrame, lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """Per known talent: total views and a sketch estimate of distinct content."""
    eligible = rows.where(known("talent_name") & (F.col("views") > 0))
    return eligible.groupBy("talent_name").agg(
        F.sum("views").cast("bigint").alias("total_views"),
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), "content_id"), lg_entries)).cast("bigint")
        .alias("content_count_approx"),
    )


def talent_efficiency(rows: DataFrame) -> DataFrame:
    """Talent stats plus views per content item, without rows holding any null."""
    stats = talent_stats(rows)
    return stats.withColumn(
        "views_per_content",
        F.try_divide(F.col("total_views").cast("double"), F.col("content_count").cast("double")),
    ).dropna()


def views_by(rows: DataFrame, *dimensions: str) -> DataFrame:
    """Total views per combination of known values of ``dimensions``."""
    predicate = F.col("views") > 0
    for d in dimensions:
        predicate = predicate & known(d)
    return rows.where(predicate).groupBy(*dimensions).agg(F.sum("views").cast("bigint").alias("views"))


def dimension_breakdowns(rows: DataFrame) -> DataFrame:
    """Every single-dimension breakdown in one long table, from one pass over the rows.

    Each row is unpivoted into one entry per dimension; entries with an
    unknown value are dropped and the rest summed per (dimension, value),
    with partial sums combined map-side.
    """
    dims = [d for d, _ in BREAKDOWN_DIMENSIONS]
    long = rows.where(F.col("views") > 0).select(
        "views",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims]))
        .alias("entry"),
    )
    labels = F.create_map(*[x for d, label in BREAKDOWN_DIMENSIONS for x in (F.lit(d), F.lit(label))])
    kept = long.where(F.col("entry.value") != labels[F.col("entry.dimension")])
    return kept.groupBy(F.col("entry.dimension").alias("dimension"), F.col("entry.value").alias("value")).agg(
        F.sum("views").cast("bigint").alias("views"))


def duration_by_type(rows: DataFrame) -> DataFrame:
    """Mean duration per known content type over rows with views and a title."""
    eligible = viewed_content(rows).where(known("content_type_csv"))
    return eligible.groupBy("content_type_csv").agg(F.avg("avg_duration_seconds").alias("avg_duration"))


def top_k(frame: DataFrame, k: int, order: list[Column], name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1 (a bounded top-k, no global sort)."""
    head = frame.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), "*")


def top_content(rows: DataFrame, k: int = 15) -> DataFrame:
    """Top mart rows by views (a title can repeat), with a 50-character label."""
    order = [F.col("views").desc(), F.col("title").asc_nulls_last(),
             F.col("avg_duration_seconds").asc_nulls_last(), F.col("talent_name").asc_nulls_last()]
    head = top_k(viewed_content(rows), k, order)
    return head.select("position", "title", truncate_label(F.col("title"), 50).alias("label"), "views",
                       "avg_duration_seconds", "talent_name")


def top_groups(grouped: DataFrame, key: str, measure: str, k: int = 10) -> DataFrame:
    """Top ``k`` groups by ``measure`` descending, ties by ``key`` ascending."""
    return top_k(grouped, k, [F.col(measure).desc(), F.col(key).asc()])


def shares(grouped: DataFrame, measure: str = "views") -> DataFrame:
    """Each group's percent of the total of ``measure`` over all given groups."""
    total = grouped.select(F.sum(measure)).scalar()
    return grouped.withColumn("share_pct", F.try_divide(F.col(measure).cast("double"), total.cast("double")) * 100)


def views_vs_duration(rows: DataFrame) -> DataFrame:
    """Scatter points: views and mean duration of rows with both positive, 30-character label."""
    points = rows.where((F.col("views") > 0) & (F.col("avg_duration_seconds") > 0))
    return points.select("views", "avg_duration_seconds", truncate_label(F.col("title"), 30).alias("label"))


def daily_views(rows: DataFrame) -> DataFrame:
    """Views per UTC date of each row's first-seen time (last-seen if no row has one).

    The time column is chosen once for the whole input; rows whose time text
    does not parse are left out.  All views of a row go to one date.
    """
    has_first = rows.select(F.count("first_seen") > 0).scalar()
    text = F.when(has_first, F.col("first_seen")).otherwise(F.col("last_seen"))
    dated = rows.select(utc_date(parse_event_time(text)).alias("date"), "views").where(F.col("date").isNotNull())
    return dated.groupBy("date").agg(F.sum("views").cast("bigint").alias("views"))


DETAIL_ORDER: list[str] = ["app_os", "content_id", "title", "content_type", "talent_name", "country_name",
                           "city", "avg_duration_seconds", "first_seen", "last_seen"]


def sorted_detail(rows: DataFrame) -> DataFrame:
    """All rows numbered by views descending, ties by the remaining columns ascending."""
    order = [F.col("views").desc()] + [F.col(c).asc_nulls_last() for c in DETAIL_ORDER]
    return number_rows(rows, order)
