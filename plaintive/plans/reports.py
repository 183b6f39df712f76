"""Reports over the labelled complaint table (``labeled_complaints``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keywords import classify, load_rule_set
from ..functions.text import normalize_brand
from ..operators import reports as R
from ..operators import sectors as S
from ..session import run_folder
from ..sources.tables import read_table
from ._sql import sector_of
from .jobs import write_sectored


log = logging.getLogger(__name__)


def _labeled(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "labeled_complaints")


def _sector_rules(spark: SparkSession, base: str):
    return load_rule_set(read_table(spark, base, "keyword_rules"), "sector")


def row_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the labelled table, repeated and partly NULL rows included."""
    return R.row_count(_labeled(spark, base))


def label_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every stored dimension value (failure strings included) with its rows and the table total."""
    return R.label_audit(_labeled(spark, base)).select("servqual_dimension", "n_complaints", "n_total")


def severity_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows per stored severity value, NULL and unknown labels included."""
    return R.value_counts(_labeled(spark, base), "severity")


def dimension_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows per stored dimension value: the model-failure audit."""
    return R.value_counts(_labeled(spark, base), "servqual_dimension")


def core_dimension_series(spark: SparkSession, base: str) -> DataFrame:
    """Chart data for the five service-quality dimensions."""
    return R.core_dimension_series(_labeled(spark, base))


def severity_series(spark: SparkSession, base: str) -> DataFrame:
    """Chart data for high, medium and low severity."""
    return R.severity_series(_labeled(spark, base))


def brand_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Rows per raw brand as stored."""
    return R.value_counts(_labeled(spark, base), "brand")


def top_brands(spark: SparkSession, base: str) -> DataFrame:
    """The ten brands with most labelled complaints."""
    return R.top_values(_labeled(spark, base), "brand", 10)


def top_dimension_labels(spark: SparkSession, base: str) -> DataFrame:
    """The twenty most frequent stored dimension values."""
    return R.top_values(_labeled(spark, base), "servqual_dimension", 20)


def keep_core_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Complaints labelled with one of the five real dimensions."""
    return R.keep_core_dimensions(_labeled(spark, base))


def preview_labeled(spark: SparkSession, base: str) -> DataFrame:
    """The first five labelled rows in a fixed order, cells cut to forty characters."""
    return R.preview(_labeled(spark, base))


def model_failure_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows per outcome family of the dimension model."""
    return R.model_failure_audit(_labeled(spark, base))


def severity_dimension_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Severity by dimension, valid labels only."""
    return R.severity_dimension_matrix(_labeled(spark, base))


def brand_severity_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per brand: severity counts and the high share."""
    return R.brand_severity_profile(_labeled(spark, base))


def brand_case_variants(spark: SparkSession, base: str) -> DataFrame:
    """Normalised brands stored under several raw spellings."""
    return R.brand_case_variants(_labeled(spark, base))


def sector_report(spark: SparkSession, base: str) -> DataFrame:
    """Which sectors draw the most complaints, and from how many brands (top 50)."""
    return S.sector_totals(_labeled(spark, base), _sector_rules(spark, base)).select("sector", "n_brands", "n_complaints")


def classify_brand_sector(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct brand with its normalised form and sector."""
    return S.brand_sectors(_labeled(spark, base), _sector_rules(spark, base))


def unmatched_brand_report(spark: SparkSession, base: str) -> DataFrame:
    """Brands no sector keyword matches, with their complaint counts."""
    per_brand = _labeled(spark, base).groupBy("brand").agg(F.count(F.lit(1)).cast("long").alias("n_complaints"))
    rs = _sector_rules(spark, base)
    out = classify(per_brand.withColumn("_norm", normalize_brand("brand")), "_norm", rs, "_label")
    unmatched = F.col("_label").isNull() | F.col("_norm").isNull() | (F.col("_norm") == "")
    return out.filter(unmatched).select("brand", "n_complaints")


def sector_severity_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Sector by stored severity with each cell's share of its sector."""
    return S.sector_breakdown(_labeled(spark, base), _sector_rules(spark, base), "severity") \
        .select("sector", "severity", "n_complaints", "share")


def sector_dimension_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Sector by real dimension with shares within each sector."""
    core = R.keep_core_dimensions(_labeled(spark, base))
    return S.sector_breakdown(core, _sector_rules(spark, base), "servqual_dimension") \
        .select("sector", "servqual_dimension", "n_complaints", "share")


def brand_rank_within_sector(spark: SparkSession, base: str) -> DataFrame:
    """The three brands with most complaints in each sector."""
    return S.ranked_brands(_labeled(spark, base), _sector_rules(spark, base), 3)


def sector_brand_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Per sector: leading brand, its share and the share of the ten leading brands."""
    return S.brand_concentration(_labeled(spark, base), _sector_rules(spark, base), 10)


def text_length_by_sector(spark: SparkSession, base: str) -> DataFrame:
    """Per sector, the spread of complaint text lengths in code points."""
    return S.text_length_by_sector(_labeled(spark, base), _sector_rules(spark, base))


def sector_enrichment_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the sectored table (every labelled row with brand_norm and sector), report per sector, return the table."""
    path = run_folder(spark, "sectored")
    report = write_sectored(_labeled(spark, base), _sector_rules(spark, base), path)
    for row in report.collect():
        log.info("sector %s: %d complaints, %d brands", row.sector, row.n_complaints, row.n_brands)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) for the reports above.
ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM labeled_complaints"
LABEL_AUDIT_SQL = ("SELECT servqual_dimension, count(*) AS n_complaints, "
                   "(SELECT count(*) FROM labeled_complaints) AS n_total FROM labeled_complaints GROUP BY 1")
SEVERITY_DISTRIBUTION_SQL = "SELECT severity, count(*) AS n_complaints FROM labeled_complaints GROUP BY 1"
DIMENSION_DISTRIBUTION_SQL = "SELECT servqual_dimension, count(*) AS n_complaints FROM labeled_complaints GROUP BY 1"
CORE_DIMENSION_SERIES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, servqual_dimension) AS INTEGER) AS position, "
    "servqual_dimension, n AS n_complaints, format('{:,}', n) AS count_label FROM ("
    "SELECT servqual_dimension, count(*) AS n FROM labeled_complaints WHERE servqual_dimension IN "
    "('Reliability','Responsiveness','Assurance','Empathy','Tangibles') GROUP BY 1)")
SEVERITY_SERIES_SQL = (
    "SELECT CAST(CASE severity WHEN 'yuksek' THEN 1 WHEN 'orta' THEN 2 ELSE 3 END AS INTEGER) AS position, "
    "severity, count(*) AS n_complaints, format('{:,}', count(*)) AS count_label FROM labeled_complaints "
    "WHERE severity IN ('yuksek','orta','dusuk') GROUP BY severity")
BRAND_FREQUENCY_SQL = "SELECT brand, count(*) AS n_complaints FROM labeled_complaints GROUP BY 1"
TOP_BRANDS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, brand ASC NULLS LAST) AS INTEGER) AS rank, brand, n AS n_complaints "
    "FROM (SELECT brand, count(*) AS n FROM labeled_complaints GROUP BY 1) ORDER BY n DESC, brand ASC NULLS LAST LIMIT 10")
TOP_DIMENSION_LABELS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, servqual_dimension ASC NULLS LAST) AS INTEGER) AS rank, "
    "servqual_dimension, n AS n_complaints FROM (SELECT servqual_dimension, count(*) AS n FROM labeled_complaints "
    "GROUP BY 1) ORDER BY n DESC, servqual_dimension ASC NULLS LAST LIMIT 20")
KEEP_CORE_DIMENSIONS_SQL = (
    "SELECT * FROM labeled_complaints WHERE servqual_dimension IN "
    "('Reliability','Responsiveness','Assurance','Empathy','Tangibles')")
PREVIEW_LABELED_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY brand NULLS FIRST, servqual_dimension NULLS FIRST, severity NULLS FIRST, "
    "link NULLS FIRST, clean_text NULLS FIRST) AS INTEGER) AS position, substr(brand, 1, 40) AS brand, "
    "substr(servqual_dimension, 1, 40) AS servqual_dimension, substr(severity, 1, 40) AS severity, "
    "substr(link, 1, 40) AS link, substr(clean_text, 1, 40) AS clean_text FROM labeled_complaints "
    "ORDER BY brand NULLS FIRST, servqual_dimension NULLS FIRST, severity NULLS FIRST, link NULLS FIRST, "
    "clean_text NULLS FIRST LIMIT 5")
MODEL_FAILURE_AUDIT_SQL = (
    "SELECT family, count(*) AS n_complaints, count(DISTINCT servqual_dimension) AS n_values, "
    "count(*) / (SELECT count(*) FROM labeled_complaints) AS share FROM (SELECT servqual_dimension, CASE "
    "WHEN servqual_dimension IS NULL THEN 'null' "
    "WHEN servqual_dimension IN ('Reliability','Responsiveness','Assurance','Empathy','Tangibles') THEN 'core' "
    "WHEN servqual_dimension = 'Unclassified' THEN 'unclassified' "
    "WHEN starts_with(servqual_dimension, 'API_Hata_Kodu_') THEN 'api_error' "
    "WHEN starts_with(servqual_dimension, 'Baglanti_Hatasi_') THEN 'connection_error' "
    "WHEN starts_with(servqual_dimension, 'Anlasilmayan_Cevap_') THEN 'unparsed_reply' ELSE 'other' END AS family "
    "FROM labeled_complaints) GROUP BY family")
SEVERITY_DIMENSION_MATRIX_SQL = (
    "SELECT severity, servqual_dimension, count(*) AS n_complaints FROM labeled_complaints "
    "WHERE severity IN ('yuksek','orta','dusuk') AND servqual_dimension IN "
    "('Reliability','Responsiveness','Assurance','Empathy','Tangibles') GROUP BY 1, 2")
BRAND_SEVERITY_PROFILE_SQL = (
    "SELECT brand, count(*) AS n_complaints, count(*) FILTER (WHERE severity = 'yuksek') AS n_high, "
    "count(*) FILTER (WHERE severity = 'orta') AS n_medium, count(*) FILTER (WHERE severity = 'dusuk') AS n_low, "
    "count(*) FILTER (WHERE severity IS NULL OR severity NOT IN ('yuksek','orta','dusuk')) AS n_other, "
    "count(*) FILTER (WHERE severity = 'yuksek') / count(*) AS high_share "
    "FROM labeled_complaints WHERE brand IS NOT NULL GROUP BY brand")
BRAND_CASE_VARIANTS_SQL = (
    "SELECT lower(trim(brand, ' ')) AS brand_norm, count(DISTINCT brand) AS n_variants, "
    "list_sort(list(DISTINCT brand)) AS variants, count(*) AS n_complaints FROM labeled_complaints "
    "WHERE brand IS NOT NULL GROUP BY 1 HAVING count(DISTINCT brand) >= 2")
_SECTORED = f"SELECT *, {sector_of('brand')} AS sector FROM labeled_complaints"
SECTOR_REPORT_SQL = (
    f"SELECT sector, count(DISTINCT brand) AS n_brands, count(*) AS n_complaints FROM ({_SECTORED}) "
    "GROUP BY sector ORDER BY n_complaints DESC, sector LIMIT 50")
CLASSIFY_BRAND_SECTOR_SQL = (
    f"SELECT brand, lower(trim(brand, ' ')) AS brand_norm, {sector_of('brand')} AS sector "
    "FROM (SELECT DISTINCT brand FROM labeled_complaints)")
UNMATCHED_BRAND_REPORT_SQL = (
    "SELECT brand, count(*) AS n_complaints FROM labeled_complaints WHERE NOT EXISTS (SELECT 1 FROM keyword_rules r "
    "WHERE r.rule_set = 'sector' AND coalesce(trim(brand, ' '), '') <> '' "
    "AND strpos(lower(trim(brand, ' ')), r.keyword) > 0) GROUP BY brand")
SECTOR_SEVERITY_MATRIX_SQL = (
    f"SELECT sector, severity, count(*) AS n_complaints, count(*) / sum(count(*)) OVER (PARTITION BY sector) AS share "
    f"FROM ({_SECTORED}) GROUP BY sector, severity")
SECTOR_DIMENSION_MATRIX_SQL = (
    f"SELECT sector, servqual_dimension, count(*) AS n_complaints, "
    f"count(*) / sum(count(*)) OVER (PARTITION BY sector) AS share FROM ({_SECTORED}) WHERE servqual_dimension IN "
    "('Reliability','Responsiveness','Assurance','Empathy','Tangibles') GROUP BY sector, servqual_dimension")
BRAND_RANK_WITHIN_SECTOR_SQL = (
    "SELECT sector, CAST(rank AS INTEGER) AS rank, brand, n_complaints FROM ("
    "SELECT sector, brand, n AS n_complaints, row_number() OVER (PARTITION BY sector ORDER BY n DESC, brand) AS rank "
    f"FROM (SELECT sector, brand, count(*) AS n FROM ({_SECTORED}) WHERE brand IS NOT NULL GROUP BY 1, 2)) "
    "WHERE rank <= 3")
SECTOR_BRAND_CONCENTRATION_SQL = (
    "WITH s AS (" + _SECTORED + "), b AS (SELECT sector, brand, count(*) AS n, row_number() OVER "
    "(PARTITION BY sector ORDER BY count(*) DESC, brand) AS rk FROM s WHERE brand IS NOT NULL GROUP BY 1, 2), "
    "t AS (SELECT sector, count(*) AS n_complaints FROM s GROUP BY 1) "
    "SELECT t.sector, t.n_complaints, max(b.brand) FILTER (WHERE b.rk = 1) AS top_brand, "
    "coalesce(max(b.n) FILTER (WHERE b.rk = 1), 0) / t.n_complaints AS top_share, "
    "coalesce(sum(b.n) FILTER (WHERE b.rk <= 10), 0) / t.n_complaints AS top10_share "
    "FROM t LEFT JOIN b ON t.sector = b.sector GROUP BY t.sector, t.n_complaints")
TEXT_LENGTH_BY_SECTOR_SQL = (
    f"SELECT sector, count(*) AS n_complaints, min(length(clean_text)) AS min_chars, max(length(clean_text)) AS max_chars, "
    f"avg(length(clean_text)) AS avg_chars, count(*) FILTER (WHERE clean_text = '') AS n_empty FROM ({_SECTORED}) "
    "GROUP BY sector")
SECTOR_ENRICHMENT_REPORT_SQL = (
    f"SELECT brand, servqual_dimension, severity, link, clean_text, lower(trim(brand, ' ')) AS brand_norm, "
    f"{sector_of('brand')} AS sector FROM labeled_complaints")
