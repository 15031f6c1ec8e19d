"""Documents that contain benchmark questions, also with other names, numbers or units.

Texts become templates: a capitalised word, a number and a unit after a number are replaced by
placeholders of their type. A second template, of the text in lower case, finds copies whose names have
lost their capitals. Windows of five template words are looked up among those of the
benchmark. A document holds a question if at least 80 percent of the question's windows are found
in stretches that line up with it. Values in placeholders must be consistent: wherever the question
repeats a value, the document repeats the value that it has in its place. A window with a value that
breaks this does not count.

A question too short for such windows, or made of names and numbers only, is looked up word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..session import broadcast_if_small
from .expressions import let
from .staging import read_table, row_key, staged

WINDOW_WORDS = 5
MIN_SHARE = 0.8
#: Windows of the benchmark with fewer words that are not placeholders say too little.
MIN_LITERALS = 3
UNITS = ("mm cm m km in ft yd mi inch inches foot feet mile miles meter meters metre metres "
         "mg g kg t oz lb gram grams kilogram kilograms pound pounds ml l liter liters litre litres "
         "s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years "
         "mph kmh percent degree degrees usd eur dollar dollars euro euros cent cents").split()


def plain_words(text: Column) -> Column:
    """Words of letters and digits, joined by single spaces."""
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " "))


def template(words: Column) -> Column:
    """Joined words with a placeholder for each name, number and unit, otherwise in lower case."""
    named = F.regexp_replace(words, r"(?<![^ ])\p{Lu}[\p{Ll}\p{M}]+(?![^ ])", "<name>")
    numbered = F.regexp_replace(F.lower(named), r"(?<![^ ])\p{N}+(?![^ ])", "<number>")
    return F.regexp_replace(numbered, rf"(?<=<number> )(?:{'|'.join(UNITS)})(?![^ ])", "<unit>")


def windows(words: Column, sizes: list[int]) -> Column:
    """Place and hash of every run of so many words, for each size."""
    def runs(all_words: Column, n: int) -> Column:
        places = F.when(F.size(all_words) >= n, F.sequence(F.lit(0), F.size(all_words) - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(*(all_words[i + j] for j in range(n))).alias("hash")))

    return let(F.split(words, " "), lambda w: F.concat(*(runs(w, n) for n in sizes)))


def question_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, question, size, n_windows, item_at, hash``; a question shorter than a window is one window.

    ``question`` is the text's plain words, once as they are and once in lower case. Null texts, and questions without a window that has
    enough words beside placeholders, have no rows.
    """
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("question")).filter("question != ''")
    items = items.union(items.withColumn("question", F.lower("question"))).distinct()
    items = items.withColumn("words", F.split(template(F.col("question")), " "))
    items = items.withColumn("size", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    places = items.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("item_at"))
    places = places.withColumn("run", F.slice("words", F.col("item_at") + 1, F.col("size")))
    telling = places.filter(F.size(F.filter("run", lambda w: ~w.startswith("<"))) >= MIN_LITERALS)
    hashed = F.coalesce(*(F.when(F.col("size") == n, F.xxhash64(*(F.col("run")[j] for j in range(n))))
                          for n in range(MIN_LITERALS, WINDOW_WORDS + 1)))
    rows = telling.select("item_id", "question", "size", "item_at", hashed.alias("hash"))
    return rows.join(rows.groupBy("item_id", "question").agg(F.count("*").alias("n_windows")), ["item_id", "question"])


def _document_windows(text: Column, sizes: list[int]) -> Column:
    """Windows of a text's template, and those that differ in the template of its lower case."""
    return let(plain_words(text), lambda words: let(windows(template(words), sizes), lambda named: F.concat(
        named, F.filter(windows(template(F.lower(words)), sizes), lambda run, i: run["hash"] != named[i]["hash"]))))


def rarest_windows(asked: DataFrame) -> DataFrame:
    """For each question, the windows that fewest questions have, one more than a document may lack.

    A document that holds the question has at least one of them. So a phrase that very many questions begin with
    does not pair each document that has it with all of them.
    """
    shared = asked.groupBy("hash").agg(F.count("*").alias("questions"))
    order = Window.partitionBy("item_id", "question").orderBy("questions", "item_at")
    ranked = asked.join(shared, "hash").withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= F.floor((1 - MIN_SHARE) * F.col("n_windows") + 1e-9) + 1)


def _stretches(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """Stretches of each document that line up with a question, gathered by document and question."""
    sizes = sorted(r.size for r in asked.select("size").distinct().collect())
    item = ["doc_id", "key", "item_id", "question", "size", "n_windows"]
    if not sizes:
        return docs.select("doc_id", row_key().alias("key")).join(asked, F.lit(False)).select(*item, F.array(F.struct(
            F.lit(0).alias("shift"), F.array("item_at").alias("held"))).alias("stretches"))
    keyed = docs.select("doc_id", "text", row_key().alias("key"))
    run = F.explode(_document_windows(F.col("text"), sizes)).alias("run")
    first = keyed.select("doc_id", "key", run).select("doc_id", "key", "run.hash")
    pairs = staged(first.join(broadcast_if_small(rarest_windows(asked).select("hash", "item_id", "question")), "hash")
                   .select("doc_id", "key", "item_id", "question").distinct(), "question-candidates")
    pairs = pairs.withColumnRenamed("doc_id", "its_id").withColumnRenamed("key", "its_key")
    same = F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("key") == F.col("its_key"))
    texts = keyed.join(broadcast_if_small(pairs.select("its_id", "its_key").distinct()), same, "left_semi").dropDuplicates(["doc_id", "key"])
    runs = texts.select("doc_id", "key", run).select("doc_id", "key", "run.at", "run.hash").join(broadcast_if_small(pairs), same)
    found = runs.drop("its_id", "its_key").join(broadcast_if_small(asked), ["hash", "item_id", "question"])
    lined_up = found.groupBy(*item, (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("held"))
    together = lined_up.groupBy(*item).agg(F.collect_list(F.struct("shift", "held")).alias("stretches"))
    return together.filter(_different(F.col("stretches")) >= MIN_SHARE * F.col("n_windows"))


def _different(stretches: Column) -> Column:
    """How many windows of the question the stretches hold, each counted once."""
    return F.size(F.array_distinct(F.flatten(stretches["held"])))


def _values(stretch: Column, size: Column, asked: Column, shape: Column, given: Column) -> Column:
    """Place, and the question's and the document's value for each placeholder in a stretch."""
    places = F.filter(F.sequence(F.array_min(stretch["held"]), F.array_max(stretch["held"]) + size - 1), lambda i: shape[i].startswith("<"))
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.lower(asked[i]).alias("asked"),
                                                  F.lower(F.get(given, i + stretch["shift"])).alias("given")))


def _inconsistent(values: Column) -> Column:
    """Values other than the one that stands most often for the same value of the question, or as often and unchanged."""
    def vote(v: Column) -> Column:
        times = F.size(F.filter(values, lambda u: (u["asked"] == v["asked"]) & (u["given"] == v["given"])))
        return F.struct(v["at"].alias("at"), v["asked"].alias("asked"),
                        F.struct(times.alias("times"), (v["asked"] == v["given"]).alias("same"), v["given"].alias("given")).alias("vote"))

    return let(F.transform(values, vote), lambda votes: F.filter(votes, lambda v: F.exists(
        votes, lambda u: (u["asked"] == v["asked"]) & (u["vote"] > v["vote"]))))


def _consistent(held: Column, size: Column, values: Column) -> Column:
    """Windows without an inconsistent value."""
    return let(_inconsistent(values), lambda wrong: F.filter(
        held, lambda at: ~F.exists(wrong, lambda v: (v["at"] >= at) & (v["at"] < at + size))))


def _judged(text: Column, question: Column, stretches: Column, size: Column) -> Column:
    """For each stretch its windows with consistent values, and whether a value differs from the question's."""
    def judge(stretch: Column, asked: Column, shape: Column, given: Column) -> Column:
        return let(_values(stretch, size, asked, shape, given), lambda values: F.struct(
            _consistent(stretch["held"], size, values).alias("held"),
            F.exists(values, lambda v: v["asked"] != v["given"]).alias("changed")))

    return let(F.split(plain_words(text), " "), lambda given: let(F.split(question, " "), lambda asked: let(
        F.split(template(question), " "),
        lambda shape: F.transform(stretches, lambda s: judge(s, asked, shape, given)))))


def quoted(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """``doc_id, key, item_id`` of documents that have a question's words one after another, whatever their case.

    ``questions`` has ``item_id`` and ``question``, plain words in lower case. One of fewer than ``MIN_LITERALS`` words
    must fill a line, as many texts have such words by chance.
    """
    count = F.size(F.split("question", " "))
    questions = questions.withColumn("size", F.least(count, F.lit(WINDOW_WORDS)))
    sizes = sorted(r.size for r in questions.select("size").distinct().collect())
    keyed = docs.select("doc_id", "text", row_key().alias("key"))
    lines = keyed.select("doc_id", "key", F.explode(F.split("text", "\n")).alias("line"))
    whole = (lines.select("doc_id", "key", F.lower(plain_words(F.col("line"))).alias("question"))
             .join(broadcast_if_small(questions.filter(F.col("size") < MIN_LITERALS)), "question").select("doc_id", "key", "item_id"))
    longer = [n for n in sizes if n >= MIN_LITERALS]
    if not longer:
        return whole.distinct()
    hashed = F.coalesce(*(F.when(F.col("size") == n, F.xxhash64(*(F.split("question", " ")[j] for j in range(n)))) for n in longer))
    words = keyed.select("doc_id", "key", F.lower(plain_words(F.col("text"))).alias("words"))
    places = words.select("doc_id", "key", F.explode(F.array_distinct(windows(F.col("words"), longer)["hash"])).alias("hash"))
    found = places.join(broadcast_if_small(questions.withColumn("hash", hashed).filter("hash IS NOT NULL")), "hash")
    found = found.select("doc_id", "key", "item_id", "question").withColumnsRenamed({"doc_id": "its_id", "key": "its_key"})
    same = F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("key") == F.col("its_key"))
    exact = words.join(found, same).filter(F.contains(F.concat(F.lit(" "), "words", F.lit(" ")), F.concat(F.lit(" "), "question", F.lit(" "))))
    return whole.union(exact.select("doc_id", "key", "item_id")).distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and each question it holds.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. Returns ``doc_id``, ``item_id``, ``share`` of the question's windows, ``changed`` (true if a
    name, number or unit differs) and ``key``, which tells rows apart that repeat a ``doc_id``. Null and
    empty texts hold no question. Repeated rows give one result, and so do repeated questions.
    """
    asked = staged(question_windows(benchmark), "question-windows")
    held = staged(_stretches(docs, asked), "lined-up-stretches").withColumnsRenamed({"doc_id": "its_id", "key": "its_key"})
    same = F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("key") == F.col("its_key"))
    texts = docs.select("doc_id", "text", row_key().alias("key")).join(broadcast_if_small(held), same)
    judged = texts.select("doc_id", "key", "item_id", "question", "n_windows",
                          _judged(*map(F.col, ("text", "question", "stretches", "size"))).alias("judged"))
    found = judged.select("doc_id", "item_id", (_different(F.col("judged")) / F.col("n_windows")).alias("share"),
                          F.exists("judged", lambda s: s["changed"] & (F.size(s["held"]) > 0)).alias("changed"), "key", "question")
    found = (found.filter(F.col("share") >= MIN_SHARE).groupBy("doc_id", "item_id", "key", F.lower("question").alias("question"))
            .agg(F.max("share").alias("share"), F.bool_or("changed").alias("changed"))
            .select("doc_id", "item_id", "share", "changed", "key").distinct())
    short = benchmark.select("item_id", F.lower(plain_words(F.col("text"))).alias("question")).filter("question <> ''").distinct()
    short = staged(short.join(asked.select(F.lower("question").alias("question")), "question", "left_anti"), "short-questions")
    if short.isEmpty():
        return found
    exact = quoted(docs, short).select("doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(False).alias("changed"), "key")
    return found.union(exact)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark question, all columns as they are."""
    found = staged(contaminated(docs, benchmark).select(F.col("doc_id").alias("its_id"), F.col("key").alias("its_key")).distinct(), "contaminated")
    doc = F.col("doc")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), row_key().alias("key"))
    same = doc["doc_id"].eqNullSafe(F.col("its_id")) & (F.col("key") == F.col("its_key"))
    return rows.join(broadcast_if_small(found), same, "left_anti").select(*(doc.getField(c).alias(c) for c in docs.columns))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark question."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("key")
