"""Compare the model's word pieces with the node texts cut by the same rules.

The scoring model's tokenizer cuts a text into words at white space; a word
of some length is one piece, a longer one gives its first characters and the
rest behind a continuation mark. The lengths and the mark are settings, so the
cut is a built-in expression over the whole node table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqmark.functions.columns import is_special_token
from seqmark.operators.scans import running_sum

WHITE_SPACE = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]+"


@dataclass(frozen=True)
class PieceRules:
    """Settings of the tokenizer."""

    whole_word_max_chars: int
    first_piece_chars: int
    continuation_prefix: str
    skip_xpath_containing: str


def piece_rules(settings: DataFrame) -> PieceRules:
    """The rules from a table with one row per setting."""
    value = {r["setting"]: r["value"] for r in settings.select("setting", "value").collect()}
    return PieceRules(int(value["whole_word_max_chars"]), int(value["first_piece_chars"]),
                      value["continuation_prefix"], value["skip_xpath_containing"])


def words_of(text: Column) -> Column:
    """Words of a text, cut at white space; none for a blank or null one."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def word_pieces(word: Column, rules: PieceRules) -> Column:
    return F.when(F.length(word) <= rules.whole_word_max_chars, F.array(word)).otherwise(F.array(
        F.substring(word, 1, rules.first_piece_chars),
        F.concat(F.lit(rules.continuation_prefix), F.substr(word, F.lit(rules.first_piece_chars + 1)))))


def pieces_of(text: Column, rules: PieceRules) -> Column:
    """Word pieces of a text."""
    return F.flatten(F.transform(words_of(text), lambda w: word_pieces(w, rules)))


def model_sequence(token_logits: DataFrame) -> DataFrame:
    """(contract_id, pos, token, xpath) of pieces strictly between the first
    and last special piece of each window, numbered over the contract."""
    w = Window.partitionBy("contract_id", "window_idx")
    special_pos = F.when(is_special_token(F.col("token")), F.col("token_pos"))
    rows = token_logits.select("contract_id", "window_idx", "token_pos", "token", "xpath",
                               F.min(special_pos).over(w).alias("_f"),
                               F.max(special_pos).over(w).alias("_l"))
    inner = rows.where((F.col("token_pos") > F.col("_f")) & (F.col("token_pos") < F.col("_l")))
    numbered = running_sum(inner, "contract_id", "window_idx", ["token_pos"], F.lit(1), "_n")
    return numbered.select("contract_id", (F.col("_n") - 1).cast("long").alias("pos"),
                           "token", "xpath")


def node_sequence(nodes: DataFrame, rules: PieceRules) -> DataFrame:
    """(contract_id, pos, token, xpath) of the node texts' pieces, in node order."""
    read = nodes.where(~F.col("xpath").contains(rules.skip_xpath_containing))
    tokenized = read.select("contract_id", "node_order", "xpath",
                             pieces_of(F.col("text"), rules).alias("pieces"))
    before = Window.partitionBy("contract_id").orderBy("node_order").rowsBetween(
        Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.size("pieces")).over(before), F.lit(0))
    with_off = tokenized.select("contract_id", "xpath", "pieces", offset.alias("_off"))
    exploded = with_off.select("contract_id", "xpath", "_off",
                               F.posexplode("pieces").alias("_i", "token"))
    return exploded.select("contract_id", (F.col("_off") + F.col("_i")).cast("long").alias("pos"),
                           "token", "xpath")


def zip_report(model: DataFrame, node_pieces: DataFrame) -> DataFrame:
    """Per contract with model pieces: sequence lengths, matching positions,
    whether tokens and xpaths agree everywhere, and the first position where
    the tokens differ (null when none)."""
    m = model.select("contract_id", "pos", F.col("token").alias("m_token"),
                     F.col("xpath").alias("m_xpath"))
    n = node_pieces.select("contract_id", "pos", F.col("token").alias("n_token"),
                           F.col("xpath").alias("n_xpath"))
    z = m.join(n, ["contract_id", "pos"], "full")
    z = z.join(model.select("contract_id").distinct(), "contract_id", "left_semi")
    tok_eq = F.col("m_token").eqNullSafe(F.col("n_token"))
    xp_eq = F.col("m_xpath").eqNullSafe(F.col("n_xpath"))
    out = z.groupBy("contract_id").agg(
        F.count("m_token").alias("n_model_pieces"),
        F.count("n_token").alias("n_node_pieces"),
        F.count_if(tok_eq).alias("n_token_match"),
        F.count_if(xp_eq).alias("n_xpath_match"),
        F.min(F.when(~tok_eq, F.col("pos"))).alias("first_mismatch_pos"),
        F.count(F.lit(1)).alias("_n"),
    )
    return out.select(
        "contract_id", "n_model_pieces", "n_node_pieces", "n_token_match", "n_xpath_match",
        (F.col("n_token_match") == F.col("_n")).alias("tokens_agree"),
        (F.col("n_xpath_match") == F.col("_n")).alias("xpaths_agree"),
        "first_mismatch_pos")
