"""Words that are typical of the messages that mention an entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold_case
from .matching import TEXT_LC, EntityDictionary, lowered

# A run of letters and the marks that combine with them.
WORD = r"[\p{L}\p{M}]+"


def distinctive_words(msgs: DataFrame, dictionary: EntityDictionary, k: int = 20) -> DataFrame:
    """Per entity, the ``k`` words that its messages hold most above chance.

    A word counts once per message. Its score is a * ln(a * n / (m * w)): a
    messages hold the word and mention the entity, where chance would give
    m * w / n. Only scores above 0 are kept; ties go to the smaller word, and
    words of the entity's own name are left out.

    Each message gives its words, and an empty one for itself, with the
    entities it mentions. Those are counted in the scan tasks, so the shuffle
    holds vocabulary, not text. The table of counts is checkpointed: totals and
    scores both come from it. The session needs a checkpoint folder.
    """
    words = F.array_distinct(F.regexp_extract_all(TEXT_LC, F.lit(WORD), F.lit(0)))
    mentioned = F.array_compact(F.array(*dictionary.places(F.col(TEXT_LC))))
    # Matched before the words are spread over rows, so once for each message.
    texts = lowered(msgs.select("text")).select(TEXT_LC, mentioned.alias("places"))
    rows = texts.select("places", F.explode(F.concat(words, F.array(F.lit("")))).alias("word"))
    counts = rows.groupBy("places", "word").agg(F.count("*").alias("n"))
    places = F.concat(F.array(F.lit(-1)), "places")
    counts = counts.select("word", "n", F.explode(places).alias("place")).groupBy("word", "place").agg(F.sum("n").alias("n"))
    in_entity = F.when(F.col("place") >= 0, F.struct("place", F.col("n").alias("a")))
    by_word = counts.groupBy("word").agg(
        F.max(F.when(F.col("place") < 0, F.col("n"))).alias("w"), F.collect_list(in_entity).alias("found")
    )
    by_word = by_word.checkpoint()
    # One row for each entity.
    totals = by_word.where("word = ''").select(F.col("w").alias("n"), F.inline("found")).withColumnRenamed("a", "m")
    pairs = by_word.where("word <> ''").select("word", "w", F.inline("found")).join(F.broadcast(totals), "place")
    entity = F.get(dictionary.entity_array(), F.col("place"))["entity"]
    a, n, m, w = (F.col(c).cast("double") for c in "anmw")
    scored = pairs.select(entity.alias("entity"), "word", F.col("a").alias("messages"), (a * F.ln(a * n / (m * w))).alias("score"))
    own = F.regexp_extract_all(fold_case("entity"), F.lit(WORD), F.lit(0))
    scored = scored.where((F.col("score") > 0) & ~F.array_contains(own, F.col("word")))
    best = Window.partitionBy("entity").orderBy(F.col("score").desc(), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("entity", "rank", "word", "messages", "score")
