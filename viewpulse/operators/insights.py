"""Automatic insights: arg-max findings over the filtered mart, as messages.

Every insight starts from rows with views and a title.  An insight with no
eligible rows yields no row.  Group winners break ties by the least key in
binary order; the top row breaks ties as in the content ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.text import fixed_decimals, thousands, truncate_label
from viewpulse.operators.dashboard import duration_by_type, known, top_content, viewed_content

# Message openers, as the dashboard shows them.
TROPHY = "\U0001F3C6"
STAR = "⭐"
GLOBE = "\U0001F30D"
PHONE = "\U0001F4F1"
TELEVISION = "\U0001F4FA"
WARNING = "⚠️"
NO_DATA_MESSAGE = f"{WARNING} **Data Quality**: No valid content data available for insights generation."


def _winner(grouped: DataFrame, key: str, measure: str) -> DataFrame:
    return grouped.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(1)


def _group_sum(rows: DataFrame, key: str) -> DataFrame:
    eligible = viewed_content(rows).where(known(key))
    return eligible.groupBy(key).agg(F.sum("views").cast("bigint").alias("views"))


def insight_top_content(rows: DataFrame) -> DataFrame:
    """The single top mart row by views, with its title, talent and views."""
    best = top_content(rows, 1)
    message = F.concat(
        F.lit(f"{TROPHY} **Top Performer**: '"), truncate_label(F.col("title"), 50), F.lit("' by "),
        F.col("talent_name"), F.lit(" with "), thousands(F.col("views")), F.lit(" views"))
    return best.select("title", "talent_name", "views", message.alias("message"))


def insight_top_talent(rows: DataFrame) -> DataFrame:
    """Known talent with the most views, and that total."""
    best = _winner(_group_sum(rows, "talent_name"), "talent_name", "views")
    message = F.concat(F.lit(f"{STAR} **Top Talent**: "), F.col("talent_name"), F.lit(" with "),
                       thousands(F.col("views")), F.lit(" total views"))
    return best.select("talent_name", F.col("views").alias("total_views"), message.alias("message"))


def insight_top_market(rows: DataFrame) -> DataFrame:
    """Known country with the most views, and that total."""
    best = _winner(_group_sum(rows, "country_name"), "country_name", "views")
    message = F.concat(F.lit(f"{GLOBE} **Top Market**: "), F.col("country_name"), F.lit(" accounts for "),
                       thousands(F.col("views")), F.lit(" views"))
    return best.select("country_name", "views", message.alias("message"))


def insight_platform_leader(rows: DataFrame) -> DataFrame:
    """Known OS with the most views and its percent of known-OS views."""
    per_os = _group_sum(rows, "app_os")
    total = per_os.select(F.sum("views")).scalar()
    best = _winner(per_os, "app_os", "views").withColumn(
        "share_pct", F.try_divide(F.col("views").cast("double"), total.cast("double")) * 100)
    message = F.concat(F.lit(f"{PHONE} **Platform Leader**: "), F.col("app_os"), F.lit(" accounts for "),
                       fixed_decimals(F.col("share_pct"), 1), F.lit("% of views"))
    return best.select("app_os", "views", "share_pct", message.alias("message"))


def insight_most_engaging(rows: DataFrame) -> DataFrame:
    """Known content type with the highest mean duration."""
    means = duration_by_type(rows).where(F.col("avg_duration").isNotNull())
    best = _winner(means, "content_type_csv", "avg_duration")
    message = F.concat(F.lit(f"{TELEVISION} **Most Engaging**: "), F.col("content_type_csv"),
                       F.lit(" content has highest avg duration ("), fixed_decimals(F.col("avg_duration"), 0),
                       F.lit("s)"))
    return best.select("content_type_csv", "avg_duration", message.alias("message"))


def insights(rows: DataFrame) -> DataFrame:
    """All insights in order, numbered from 1, or one data-quality notice when none apply."""
    parts = [
        (1, "top_content", insight_top_content(rows)),
        (2, "top_talent", insight_top_talent(rows)),
        (3, "top_market", insight_top_market(rows)),
        (4, "platform_leader", insight_platform_leader(rows)),
        (5, "most_engaging", insight_most_engaging(rows)),
    ]
    found = None
    for rank, kind, frame in parts:
        piece = frame.select(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), "message")
        found = piece if found is None else found.unionByName(piece)
    eligible = viewed_content(rows).select(F.count(F.lit(1))).scalar()
    notice = (rows.sparkSession.range(1)
              .where(eligible == 0)
              .select(F.lit(0).alias("rank"), F.lit("data_quality").alias("kind"),
                      F.lit(NO_DATA_MESSAGE).alias("message")))
    from pyspark.sql import Window
    every = found.unionByName(notice)
    return every.select(F.row_number().over(Window.orderBy("rank")).cast("int").alias("ordinal"), "kind", "message")
