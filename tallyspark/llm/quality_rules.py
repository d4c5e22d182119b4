"""Rule-based text quality: plain counts, then distance from what each language looks like.

Every document gets two histograms, of character classes and of common words. The
references are the medians of each language's documents that pass the plain rules, so
unusual documents don't shape them. A document is kept if its Jensen-Shannon distances
to one language are both small; very short texts are not judged by distance. All work
is done by built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.staging import staged

SPACE = r"[\x20\x09-\x0D]"
#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in a is that it for "
    "le la de et les un est que dans pour "
    "der die und ist von zu mit den eine das "
    "el y en los las por se del una con"
).split()
#: Character classes counted one after another; what is left is the last class.
CLASSES = {"lower": "[a-z]+", "space": SPACE + "+", "symbol": "[#*$%&|<>]+", "upper": "[A-Z]+", "digit": "[0-9]+", "mark": r"[\x00-\x7F]+"}


def _repeated_places(runs: Column) -> Column:
    """Sorted places of the hashes found at two places or more; ``runs``: (h, i) in order."""
    beside = lambda x, i: (F.get(runs, i - 1)["h"] == x["h"]) | (F.get(runs, i + 1)["h"] == x["h"])
    return F.sort_array(F.transform(F.filter(runs, lambda x, i: F.coalesce(beside(x, i), F.lit(False))), lambda x: x["i"]))


def _covered(places: Column, size: int) -> Column:
    """How many words the runs of ``size`` words that start at ``places`` cover."""
    after = F.slice(places, 2, F.greatest(F.size(places), F.lit(1)))
    steps = F.zip_with(places, after, lambda a, b: F.least(F.lit(size), F.coalesce(b - a, F.lit(size))))
    return F.aggregate(steps, F.lit(0), lambda total, x: total + x)


def _counts(rows: DataFrame, repeat_words: int) -> DataFrame:
    """The plain counts and both histograms of every text."""
    at = rows.withColumn("words", F.array_remove(F.split("text", SPACE + "+"), "")).withColumn("n", F.size("words"))
    left, classes = F.col("text"), []
    for i, (name, pattern) in enumerate(CLASSES.items()):
        at = at.withColumn(f"left{i}", F.regexp_replace(left, pattern, ""))
        classes.append((F.length(left) - F.length(f"left{i}")).cast("double").alias(name))
        left = F.col(f"left{i}")
    classes.append(F.length(left).cast("double"))
    at = at.withColumn("classes", F.array(*classes))
    at = at.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    # hashes of one word, two words, ... joined with the next word's, up to whole runs
    at = at.withColumn("runs", F.when(F.col("n") >= repeat_words, F.col("hashes")))
    for k in range(2, repeat_words + 1):
        tail = F.slice("hashes", k, F.greatest(F.col("n") - k + 1, F.lit(0)))
        at = at.withColumn("runs", F.zip_with(F.slice("runs", 1, F.greatest(F.col("n") - k + 1, F.lit(0))), tail, lambda a, b: F.xxhash64(a, b)))
    sorted_runs = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    at = at.withColumn("sorted_runs", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), sorted_runs))
    at = at.withColumn("places", F.when(F.col("sorted_runs").isNotNull(), _repeated_places(F.col("sorted_runs"))))
    spaced = F.concat(F.lit(" "), F.array_join(F.filter("words", lambda w: F.lower(w).isin(COMMON_WORDS)), "  "), F.lit(" "))
    at = at.withColumn("spaced", F.lower(spaced)).withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    times = lambda w: (F.length("spaced") - F.length(F.replace("spaced", F.lit(f" {w} "), F.lit("")))) / F.lit(float(len(w) + 2))
    return at.select(
        "doc_id", "lang", F.col("n").cast("long").alias("n_words"),
        (F.length("text") - F.col("classes")[1]).cast("long").alias("word_chars"), F.col("classes")[2].cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(F.col("places"), repeat_words), F.lit(0)).cast("long").alias("n_repeat_words"),
        "classes", F.array(*map(times, COMMON_WORDS)).alias("common"),
    )


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1.0)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares; what they lack to 1 is a last class."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    whole = lambda x: F.array_append(x, F.greatest(F.lit(0.0), 1 - F.aggregate(x, F.lit(0.0), lambda s, v: s + v)))
    both = F.zip_with(whole(p), whole(q), lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(both, F.lit(0.0), lambda s, v: s + v) / 2))


def quality_rules(
    docs: DataFrame, min_words: int = 10, repeat_words: int = 5, max_repeat_percent: int = 20, judge_words: int = 40,
    max_class_distance: float = 0.19, max_word_distance: float = 0.45, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Counts, distances and the verdict for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines (repeated lines with a
    word), n_repeat_words (words in runs of ``repeat_words`` found twice or more),
    base_failed (fewer than ``min_words`` words, or too many repeated ones),
    class_distance and word_distance (to the nearest language; null below
    ``judge_words`` words or without any reference) and kept. A null or empty text has
    no words and fails. ``lang_col`` only shapes the references: a null there leaves a
    document out of them, not out of the result. Rows without an id or repeating one are
    judged alone. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(lang_col).alias("lang"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    at = staged(_counts(rows, repeat_words).withColumn("base_failed", failed), "counts")
    chars = F.aggregate("classes", F.lit(0.0), lambda s, v: s + v)
    at = at.withColumn("classes", _shares(F.col("classes"), chars)).withColumn("common", _shares(F.col("common"), F.col("n_words").cast("double")))
    middle = lambda c, n: F.array(*(F.percentile_approx(F.col(c)[i], 0.5, 1000) for i in range(n)))
    judged = at.where(~F.col("base_failed") & (F.col("n_words") >= judge_words))
    known = (  # one row per language
        judged.where("lang is not null").groupBy("lang").agg(middle("classes", len(CLASSES) + 1).alias("classes"), middle("common", len(COMMON_WORDS)).alias("common")).collect()
    )
    far = F.lit(None).cast("struct<worst:double,classes:double,words:double>")
    if known:
        to = lambda r: (js_distance(F.col("classes"), F.array(*map(F.lit, r.classes))), js_distance(F.col("common"), F.array(*map(F.lit, r.common))))
        each = [F.struct(F.greatest(c / max_class_distance, w / max_word_distance).alias("worst"), c.alias("classes"), w.alias("words")) for c, w in map(to, known)]
        far = F.when(F.col("n_words") >= judge_words, F.array_min(F.array(*each)))
    at = at.withColumn("far", far)
    return at.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("far.classes").alias("class_distance"), F.col("far.words").alias("word_distance"),
        (~F.col("base_failed") & F.coalesce(F.col("far.worst") <= 1, F.lit(True))).alias("kept"),
    )
