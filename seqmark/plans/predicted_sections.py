"""Section trees that the trained tagger predicts, and their score.

A contract's words and word pieces are cut inside its row; the windows then
spread over all tasks, however long a contract is. Only label codes come back to
the words, and sections are found with window functions over runs of equal codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqmark.constants import HEADING_CODES, HEADING_NUMBER_CODES, WINDOW_LENGTH
from seqmark.operators.tagger import TaggerFiles, best_labels
from seqmark.operators.token_zip import PieceRules, word_pieces, words_of

LEVELS = len(HEADING_CODES)


def predicted_words(node_files: DataFrame, rules: PieceRules, files: TaggerFiles, tag_labels: DataFrame,
                    length: int = WINDOW_LENGTH) -> DataFrame:
    """(contract_id, pos, word, code) of every word that the tagger reads, with
    the label code of its first piece, null outside of segments."""
    read = F.filter("kept", lambda n: ~n["xpath"].contains(rules.skip_xpath_containing))
    words = node_files.where("decoded").select(
        "contract_id", F.flatten(F.transform(read, lambda n: words_of(n["text"]))).alias("words"))

    def marked(word: Column, pos: Column) -> Column:
        return F.transform(word_pieces(word, rules), lambda p, k: F.struct(
            p.alias("piece"), F.when(k == 0, F.struct(pos.alias("pos"), word.alias("word"))).alias("first")))

    pieces = words.where(F.size("words") > 0).select("contract_id", F.flatten(F.transform("words", marked)).alias("pieces"))
    inner = length - 2  # each window opens and closes with a special piece
    starts = F.sequence(F.lit(1), F.size("pieces"), F.lit(inner))
    windows = pieces.select("contract_id", F.explode(F.transform(starts, lambda s: F.slice("pieces", s, inner))).alias("pieces"))
    labelled = windows.select("contract_id", F.col("pieces.first").alias("first"),
                              best_labels(F.col("pieces.piece"), files).alias("label_id"))
    rows = labelled.select("contract_id", F.explode(F.arrays_zip("first", "label_id")).alias("w")).where("w.first is not null")
    codes = tag_labels.select("label_id", F.col("label_code").alias("code"))
    return rows.select("contract_id", "w.first.pos", "w.first.word", "w.label_id").join(codes, "label_id", "left").select(
        "contract_id", "pos", "word", "code")


def _level(code: Column, codes: tuple[str, ...]) -> Column:
    """Position among the codes of all levels, null for other codes."""
    at = F.array_position(F.array(*map(F.lit, codes)), code)
    return F.when(at > 0, (at - 1).cast("int"))


def predicted_sections(words: DataFrame) -> DataFrame:
    """(contract_id, section, level, number, title, parent, text): one row per
    run of words with one heading code. A run with the level's number code just
    before it is the section's number, and the section begins there."""
    order = Window.partitionBy("contract_id").orderBy("pos")
    changed = ~F.col("code").eqNullSafe(F.lag("code").over(order)) | (F.lag("pos").over(order).isNull())
    run = F.sum(changed.cast("int")).over(order)
    runs = words.withColumn("run", run).groupBy("contract_id", "run").agg(
        F.first("code").alias("code"), F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("words"))
    by_run = Window.partitionBy("contract_id").orderBy("run")
    runs = runs.select("contract_id", "run", F.array_join("words.word", " ").alias("text"),
                       _level(F.col("code"), HEADING_CODES).alias("level"),
                       _level(F.col("code"), HEADING_NUMBER_CODES).alias("number_level"))
    numbered = F.coalesce(F.col("level") == F.lag("number_level").over(by_run), F.lit(False))
    opens = F.coalesce(F.lead("level").over(by_run) == F.col("number_level"), F.lit(False))
    runs = runs.select("*", F.when(numbered, F.lag("text").over(by_run)).alias("number"),
                       (opens | (F.col("level").isNotNull() & ~numbered)).alias("starts"))
    runs = runs.withColumn("section", F.sum(F.col("starts").cast("int")).over(by_run) - 1).where("section >= 0")
    parts = F.array_sort(F.collect_list(F.struct("run", "text")))
    heading = F.max(F.when(F.col("level").isNotNull(), F.struct("level", "number", F.col("text").alias("title"))))
    sections = runs.groupBy("contract_id", "section").agg(heading.alias("h"), parts.alias("parts"))
    tree = sections.select("contract_id", F.col("section").cast("int").alias("section"), "h.level", "h.number", "h.title",
                           F.array_join("parts.text", " ").alias("text"))
    earlier = Window.partitionBy("contract_id").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    parent = F.lit(None).cast("int")
    for level in range(1, LEVELS):
        above = F.max(F.when(F.col("level") < level, F.col("section"))).over(earlier)
        parent = F.when(F.col("level") == level, above).otherwise(parent)
    return tree.select("contract_id", "section", "level", "number", "title", parent.alias("parent"), "text")


def section_scores(gold: DataFrame, predicted: DataFrame) -> DataFrame:
    """Precision, recall and F1 of predicted sections per level, over contracts
    with gold sections. Sections agree in level, number and title, apart from
    white space; equal ones count as often as both sides hold them."""
    def counted(sections: DataFrame, name: str) -> DataFrame:
        plain = [F.trim(F.regexp_replace(c, r"\p{IsWhite_Space}+", " ")).alias(c) for c in ("number", "title")]
        return (sections.select("contract_id", "level", *plain).groupBy("contract_id", "level", "number", "title")
                .agg(F.count(F.lit(1)).alias(name)))

    judged = predicted.join(gold.select("contract_id").distinct(), "contract_id", "left_semi")
    both = counted(gold, "g").withColumn("p", F.lit(0)).unionByName(counted(judged, "p").withColumn("g", F.lit(0)))
    pairs = both.groupBy("contract_id", "level", "number", "title").agg(F.sum("g").alias("g"), F.sum("p").alias("p"))
    levels = judged.sparkSession.range(LEVELS).select(F.col("id").cast("int").alias("level"))
    total = levels.join(pairs.withColumn("both", F.least("g", "p")).groupBy("level").agg(
        *(F.sum(c).alias(c) for c in ("g", "p", "both"))), "level", "left").na.fill(0)
    precision, recall = F.try_divide("both", "p"), F.try_divide("both", "g")
    return total.select("level", F.col("g").alias("n_gold"), F.col("p").alias("n_pred"), F.col("both").alias("n_correct"),
                        precision.alias("precision"), recall.alias("recall"),
                        F.try_divide(2 * precision * recall, precision + recall).alias("f1"))
