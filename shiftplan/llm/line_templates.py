"""Lines that recur across documents in all but their variable fields.

Lines are parsed as log lines are: numbers are masked, and a tree of fixed depth sorts lines by
their number of words and then by their leading words. In a leaf, a fixed word stands at its place in
every line of its template, and a value of a variable field only in some of them. So the words of a line
that most lines of the leaf share are its template, whatever the leaf's size. A template that occurs in
more documents than chance explains is boilerplate: the first document keeps its lines and all later ones
lose theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import broadcast_if_small
from .expressions import let
from .staging import read_table, row_key, staged

LEADING_WORDS = 3
MIN_FIXED_SHARE = 0.7
#: Shorter lines have no variable fields but numbers, and chance repeats them the more often the shorter they are.
MIN_WORDS = 5
SHORT_LINE_DOCUMENTS = 80
MIN_DOCUMENTS = 10
#: So many fixed words with letters do not recur by chance: the second document loses them.
TELLING_WORDS = 10


def least_documents(n: Column, telling: Column) -> Column:
    """Documents that a template of ``n`` words must occur in, ``telling`` of them fixed and with letters."""
    return (F.when(n < MIN_WORDS, F.ceil(SHORT_LINE_DOCUMENTS / n))
            .when(telling >= TELLING_WORDS, F.lit(2)).otherwise(F.lit(MIN_DOCUMENTS)))


def parsed_lines(docs: DataFrame) -> DataFrame:
    """Every line that has a letter, with its leaf in the tree. Words stand between spaces or tabs.

    ``n`` counts repeated spaces as words too; :func:`line_words` has the right number.
    """
    masked = F.regexp_replace(F.replace("text", F.lit("\t"), F.lit(" ")), "[0-9]+", "0")
    lines = docs.select("doc_id", row_key().alias("key"), F.posexplode(F.split(masked, "\n")).alias("line", "string"))
    lines = lines.filter(F.col("string").rlike(r"\p{L}")).withColumn("string", F.trim("string"))
    n = F.octet_length("string") - F.octet_length(F.replace("string", F.lit(" "), F.lit(""))) + 1
    return lines.withColumn("n", n).withColumn("leaf", F.xxhash64("n", F.substring_index("string", " ", LEADING_WORDS)))


def line_words(lines: DataFrame) -> DataFrame:
    """Each different line once: how many ``times`` it stands in the corpus, its words as hashes with their places, how
    many they are, and how many have letters."""
    once = lines.groupBy("leaf", "string").agg(F.count("*").alias("times"))
    once = once.withColumn("words", F.filter(F.split("string", " "), lambda w: w != ""))
    return once.select(F.xxhash64("leaf", "string").alias("id"), "times", F.size("words").alias("n"),
                       F.regexp_count("string", F.lit(r"\p{L}\S*")).alias("lettered"),
                       F.transform("words", lambda word, at: F.xxhash64("leaf", at, word)).alias("words"))


def _template(words: Column, n: Column) -> Column:
    """The most frequent words of a line, as many as must be fixed and all that are as frequent as those.

    Null if fewer words recur: then the line is no instance of a template.
    """
    least = F.when(n < MIN_WORDS, n).otherwise(F.ceil(MIN_FIXED_SHARE * n)).cast("int")
    return let(F.get(F.sort_array(words["count"], asc=False), least - 1),
               lambda count: F.when(count.isNotNull(), F.filter(words, lambda w: w["count"] >= count)))


def line_templates(lines: DataFrame) -> DataFrame:
    """``id, n, telling, template`` of each different line that has a template."""
    once = staged(line_words(lines), "different-lines")
    counts = once.select("times", F.explode("words").alias("word")).groupBy("word").agg(F.sum("times").alias("count"))
    recurring = staged(counts.filter("count > 1"), "recurring-words")
    # Single rows take less room in a shuffle than lists of them, so the words of a line are listed after it.
    words = once.select("id", F.explode("words").alias("word")).join(recurring, "word").repartition("id")
    words = words.groupBy("id").agg(F.collect_set(F.struct("count", "word")).alias("words"))
    return (once.select("id", "n", "lettered").join(words, "id")
            .withColumn("words", _template(F.col("words"), F.col("n"))).filter("words IS NOT NULL")
            .select("id", "n", (F.size("words") - F.col("n") + F.col("lettered")).alias("telling"),
                    F.xxhash64("n", F.array_sort(F.col("words")["word"])).alias("template")))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, key, line`` of the lines to drop; lines count from 0."""
    lines = staged(parsed_lines(docs), "parsed-lines")
    busy = (lines.select("leaf", "n", "doc_id", "key").distinct().groupBy("leaf", "n").count()
            .filter(F.col("count") >= least_documents(F.col("n"), F.col("n"))))
    lines = lines.join(broadcast_if_small(staged(busy.select("leaf"), "busy-leaves")), "leaf", "left_semi")
    found = staged(line_templates(lines), "line-templates")
    lines = staged(lines.select("doc_id", "key", "line", F.xxhash64("leaf", "string").alias("id"))
                   .join(broadcast_if_small(found), "id").drop("id"), "templated-lines")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    shared = (lines.groupBy("n", "template", "doc_id", "key").agg(F.max("telling").alias("telling"))
              .groupBy("n", "template")
              .agg(F.count("*").alias("documents"), F.max("telling").alias("telling"), F.min(place).alias("first"))
              .filter(F.col("documents") >= least_documents(F.col("n"), F.col("telling"))))
    # Read back, so that the join can split a template that very many lines have.
    shared = staged(shared.select("template", "first"), "shared-templates")
    return lines.join(shared, "template").filter(place != F.col("first")).select("doc_id", "key", "line")


def _without_dropped(lines: Column) -> Column:
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    return F.array_join(F.transform(kept, lambda i: lines[i]), "\n")


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without recurring lines, with the number of lines removed in ``dropped_lines``.

    Reads ``doc_id`` and ``text``; the other columns stay, but for one named ``dropped_lines``,
    which is replaced. Null and empty texts stay as they are. Repeated rows are one document and
    are treated alike. A document without an id can lose lines too. No rows give no rows.
    """
    dropped = (recurring_lines(docs).groupBy("doc_id", "key").agg(F.collect_set("line").alias("dropped"))
               .withColumnsRenamed({"doc_id": "its_id", "key": "its_key"}))
    doc = F.col("doc")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), row_key().alias("key"))
    both = rows.join(dropped, doc["doc_id"].eqNullSafe(F.col("its_id")) & (F.col("key") == F.col("its_key")), "left")
    text = F.when(F.col("dropped").isNull(), doc["text"]).otherwise(let(F.split(doc["text"], "\n"), _without_dropped))
    columns = [(text if c == "text" else doc.getField(c)).alias(c) for c in docs.columns if c != "dropped_lines"]
    return both.select(*columns, F.coalesce(F.size("dropped"), F.lit(0)).alias("dropped_lines"))


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that recur across documents."""
    docs = read_table(spark, data_dir, "documents")
    return drop_recurring_lines(docs).select("doc_id", "text", "dropped_lines")
