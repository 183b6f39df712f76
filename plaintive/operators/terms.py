"""Terms that mark a label or a week: words and word pairs found more often there than elsewhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold_case
from ..functions.times import week_start
from ..session import materialize

# Letters, combining marks and decimal digits make up a word.
_WORD = "\\p{L}\\p{M}\\p{Nd}"


def terms_of(text: Column | str) -> Column:
    """Distinct lower-case words, and distinct pairs of words with exactly one space between them."""
    # Whatever else separates two words becomes a line break, so a line holds words with single spaces.
    lines = F.split(F.regexp_replace(fold_case(text), f"[^{_WORD}]{{2,}}|[^{_WORD} ]", "\n"), "\n")

    def of_line(line: Column) -> Column:
        words = F.filter(F.split(line, " "), lambda w: w != "")
        pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(words, F.filter(pairs, lambda p: p.isNotNull()))

    return F.array_distinct(F.flatten(F.transform(lines, of_line)))


def excess() -> Column:
    """Log-likelihood ratio of a term in ``a`` of ``all_a`` rows here and ``b`` of ``all_b`` elsewhere (columns of these names)."""
    expected = lambda whole: F.col(whole) * (F.col("a") + F.col("b")) / (F.col("all_a") + F.col("all_b"))
    part = lambda n, whole: F.when(F.col(n) > 0, F.col(n) * F.ln(F.col(n) / expected(whole))).otherwise(0.0)
    return 2 * (part("a", "all_a") + part("b", "all_b"))


def marking_terms(rows: DataFrame, label_col: str, text_col: str, labels: tuple[str, ...], top: int = 50) -> DataFrame:
    """The ``top`` terms of each label by log-likelihood ratio: label, rank, term, n_label, n_other, score.

    Compared are the rows with the label and all others. Only terms more frequent
    under the label count; ties go to the smaller term. Each text is read once: the
    empty term, which every row has, counts the rows themselves.
    """
    terms = rows.select(label_col, F.explode(F.concat(F.array(F.lit("")), terms_of(F.col(text_col)))).alias("term"))
    count = lambda label: F.count_if(F.col(label_col) == label)
    counts = materialize(terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"), *[count(x).alias(f"n{i}") for i, x in enumerate(labels)]), "term-counts")
    total = counts.filter("term = ''").first()
    if total is None:
        total = dict.fromkeys(counts.columns, 0)
    sides = F.array(*[F.struct(F.lit(x).alias("label"), F.col(f"n{i}").alias("a"), (F.col("n") - F.col(f"n{i}")).alias("b"),
                               F.lit(total[f"n{i}"]).cast("bigint").alias("all_a"), F.lit(total["n"] - total[f"n{i}"]).cast("bigint").alias("all_b"))
                      for i, x in enumerate(labels)])
    each = counts.filter("term != ''").select("term", F.inline(sides)).filter("a * all_b > b * all_a")
    scored = each.withColumn("score", excess())
    order = Window.partitionBy("label").orderBy(F.desc("score"), "term")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        F.col("label").alias(label_col), "rank", "term", F.col("a").alias("n_label"), F.col("b").alias("n_other"), "score")


def emerging_terms(rows: DataFrame, day_col: str, text_col: str, brand_col: str, top: int = 20, weeks_before: int = 4) -> DataFrame:
    """The ``top`` terms of each calendar week that are far more frequent than in the weeks before.

    Returns week_start, rank, term, n_complaints, n_before, n_brands, score. Rows without a day or text don't count, nor do weeks
    with no complaints in the ``weeks_before`` weeks before them. Ties go to the smaller term. Terms are first counted per
    week alone; the empty term, which every row has, counts the complaints. A score depends on a week's two counts only, so few
    pairs of counts tell which terms can be among the best, and brands are counted for the best terms alone, in a second reading of the texts.
    """
    dated = rows.filter(F.col(day_col).isNotNull() & F.col(text_col).isNotNull())
    terms = dated.select(week_start(day_col).alias("week_start"), F.col(brand_col).alias("brand"),
                         F.explode(F.concat(F.array(F.lit("")), terms_of(F.col(text_col)))).alias("term"))
    weekly = terms.groupBy("week_start", "term").agg(F.count(F.lit(1)).alias("a"))
    earlier = Window.partitionBy("term").orderBy(F.unix_date("week_start")).rangeBetween(-7 * weeks_before, -1)
    counts = materialize(weekly.withColumn("b", F.coalesce(F.sum("a").over(earlier), F.lit(0))), "weekly-terms")
    weeks = counts.filter("term = '' and b > 0").select("week_start", F.col("a").alias("all_a"), F.col("b").alias("all_b"))
    levels = counts.filter("term != ''").groupBy("week_start", "a", "b").agg(F.count(F.lit(1)).alias("n")).join(
        F.broadcast(weeks), "week_start").filter("a * all_b > b * all_a").withColumn("score", excess())
    # Terms of a higher score: all down to this score, less those that share it.
    higher = F.sum("n").over(Window.partitionBy("week_start").orderBy(F.desc("score"))) - F.sum("n").over(Window.partitionBy("week_start", "score"))
    within = levels.withColumn("higher", higher).filter(F.col("higher") < top).select("week_start", "a", "b", "score")
    order = Window.partitionBy("week_start").orderBy(F.desc("score"), "term")
    best = materialize(counts.filter("term != ''").join(F.broadcast(within), ["week_start", "a", "b"]).withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= top), "best-terms")
    brands = terms.join(F.broadcast(best.select("week_start", "term")), ["week_start", "term"]).groupBy("week_start", "term").agg(
        F.count_distinct("brand").alias("n_brands"))
    return best.join(brands, ["week_start", "term"]).select(
        "week_start", "rank", "term", F.col("a").alias("n_complaints"), F.col("b").alias("n_before"), "n_brands", "score")
