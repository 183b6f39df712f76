"""SQL fragments shared by the reference queries (DuckDB dialect).

The reference queries restate each job's result in plain SQL over the same
tables, registered as views under their table names. Tests compare the
Spark jobs with them.
"""


def ulower(text: str) -> str:
    """SQL expression: lower case by Unicode default rules (DuckDB folds İ to a plain i)."""
    return f"lower(replace({text}, 'İ', 'i' || chr(775)))"


def sector_of(brand: str) -> str:
    """SQL expression: the sector of a raw brand expression."""
    return (
        "coalesce((SELECT arg_min(r.label, r.priority) FROM keyword_rules r "
        f"WHERE r.rule_set = 'sector' AND coalesce(trim({brand}, ' '), '') <> '' "
        f"AND strpos({ulower(f"trim({brand}, ' ')")}, r.keyword) > 0), 'Diğer / Sektör Belirlenemedi')"
    )


def dedup_raw() -> str:
    """SQL query: raw complaints deduplicated by link with the fixed survivor."""
    return (
        "SELECT title, body, link, collected_at FROM ("
        "SELECT *, row_number() OVER (PARTITION BY link ORDER BY "
        "try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') ASC NULLS LAST, title ASC NULLS LAST, "
        "body ASC NULLS LAST, collected_at ASC NULLS LAST) AS rn FROM raw_complaints) WHERE rn = 1"
    )


def brand_of(link: str) -> str:
    """SQL expression: element 3 of the link split on '/', NULL when absent."""
    return f"CASE WHEN len(string_split({link}, '/')) >= 4 THEN string_split({link}, '/')[4] END"


def clean_of(body: str) -> str:
    """SQL expression: the cleaned complaint text of a body."""
    return (f"CASE WHEN {body} IS NULL OR {body} IN ('Metin bulunamadı', 'Bağlantı Hatası') THEN NULL "
            f"ELSE regexp_replace(regexp_replace({body}, '[ \\t\\r\\n]+', ' ', 'g'), '^ | $', '', 'g') END")


def cleaned_raw() -> str:
    """SQL query: the cleaned complaint table."""
    return (f"SELECT title, body, link, collected_at, {brand_of('link')} AS brand, {clean_of('body')} AS clean_text "
            f"FROM ({dedup_raw()})")
