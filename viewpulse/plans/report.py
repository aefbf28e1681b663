"""The dashboard job: clean, profile, filter and compute every report table at once.

The cleaned mart is written once to the run folder (cutting lineage), and
every report reads that copy, so the mart is built a single time however
many reports follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import cleaning, dashboard, insights
from viewpulse.sources.tables import read_table, write_table


def report_tables(mart: DataFrame, clean: DataFrame, talent: str = "All", content_type: str = "All",
                  country: str = "All", os: str = "All", include_unknown: bool = False) -> dict[str, DataFrame]:
    """Every dashboard table, by name, from a (materialised) cleaned mart."""
    rows = clean if include_unknown else dashboard.known_rows(clean)
    rows = dashboard.facet_filter(rows, talent, content_type, country, os)
    by_country = dashboard.views_by(rows, "country_name")
    by_city = dashboard.views_by(rows, "city")
    by_os = dashboard.views_by(rows, "app_os")
    efficiency = dashboard.talent_efficiency(rows)
    top_countries = dashboard.top_groups(by_country, "country_name", "views")
    return {
        "quality_row_counts": cleaning.quality_row_counts(mart),
        "quality_null_counts": cleaning.quality_null_counts(clean),
        "facet_values": cleaning.facet_values(clean),
        "summary_kpis": dashboard.summary_kpis(rows),
        "insights": insights.insights(rows),
        "top_content": dashboard.top_content(rows),
        "views_vs_duration": dashboard.views_vs_duration(rows),
        "talent_efficiency": efficiency,
        "top_talent": dashboard.top_groups(efficiency, "talent_name", "total_views"),
        "top_countries": top_countries,
        "country_view_shares": dashboard.shares(top_countries.select("country_name", "views")),
        "top_cities": dashboard.top_groups(by_city, "city", "views"),
        "os_view_shares": dashboard.shares(by_os),
        "views_by_os_and_type": dashboard.views_by(rows, "app_os", "content_type_csv"),
        "daily_views": dashboard.daily_views(rows),
        "sorted_detail": dashboard.sorted_detail(rows),
    }


def engagement_report(spark: SparkSession, mart: DataFrame, run_folder: str) -> DataFrame:
    """Every report over a stored ``mart``, as ``(report, row)`` rows with the row in JSON."""
    clean_path = f"{run_folder}/clean_mart"
    write_table(cleaning.clean_summary(mart), clean_path, "replace")
    tables = report_tables(mart, read_table(spark, clean_path))
    parts = [frame.select(F.lit(name).alias("report"), F.to_json(F.struct("*")).alias("row"))
             for name, frame in tables.items()]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    return combined
