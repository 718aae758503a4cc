"""Entity resolution: link lines with a blank or mistyped tax id to a known firm.

A mention is a group of lines in one document with the same tax id and name. Its match keys are the counterparty
account, the name, the name's first word, the largest amount and any partial tax id. A key maps to a firm if that firm
has the majority of identified mentions with the key, so each key maps to at most one firm and no pairwise comparison
is needed.

The confidence of each combination of match keys is estimated from the ledger itself. A holdout sample of identified
documents is treated as unidentified and linked using the rest, which measures the precision of each combination.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.counterparties.master_data import normalize_name, is_counterparty_account
from saldera.functions.tax_ids import normalize_tax_id, tax_id_status
from saldera.functions.text import or_blank
from saldera.operators.joins import lookup_join
from saldera.storage.scratch import materialize

MENTION_COLUMNS = ["document_number", "counterparty_nip", "counterparty_name"]
MATCH_KEY_KINDS = ("account", "name", "first_word", "amount", "tax_id")
# One in this many identified documents is held out to estimate match key precision.
_HOLDOUT_MODULUS = 5


def link_unidentified_counterparties(
    lines: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Return every counterparty mention without a valid tax id, linked to its most likely firm.

    ``linked_nip`` is that firm's normalised id, or null if no firm reaches ``min_confidence``. ``evidence`` lists the
    kinds of key that matched, and ``confidence`` is the precision of that combination on the holdout documents.
    """
    mentions = materialize(_extract_mentions(lines))
    is_holdout = F.col("on_trial")
    identified = mentions.filter("is_identified")
    unidentified = mentions.filter(~F.col("is_identified"))
    holdout = mentions.filter(is_holdout).withColumn(
        "tax_id", _corrupt_tax_id(F.col("tax_id"))
    )
    candidates = materialize(
        _find_candidates(unidentified.union(holdout), _pointers(identified))
    )

    is_correct = F.col("firm") == normalize_tax_id(F.col("counterparty_nip"))
    precision = F.count_if(is_correct) / (F.count("*") + 1)
    confidence_by_evidence = (
        candidates.filter(is_holdout)
        .groupBy("evidence")
        .agg(precision.alias("confidence"))
    )
    best_matches = (
        candidates.filter(~is_holdout)
        # Small enough to broadcast: one row per combination of match key kinds.
        .join(F.broadcast(confidence_by_evidence), "evidence")
        .filter(F.col("confidence") >= min_confidence)
        .groupBy(*MENTION_COLUMNS)
        .agg(F.max(F.struct("confidence", "firm", "evidence")).alias("best"))
    )
    matched_kinds = (
        F.when(F.bit_get("best.evidence", F.lit(bit)) == 1, kind)
        for bit, kind in enumerate(MATCH_KEY_KINDS)
    )
    return unidentified.join(best_matches, MENTION_COLUMNS, "left").select(
        *MENTION_COLUMNS,
        "line_count",
        F.col("best.firm").alias("linked_nip"),
        "best.confidence",
        F.concat_ws("+", *matched_kinds).alias("evidence"),
    )


def _extract_mentions(lines: DataFrame) -> DataFrame:
    """Group lines into mentions with their match keys, excluding internal entries, which have no counterparty."""
    sides = (F.col("debit_account"), F.col("credit_account"))
    name = F.col("counterparty_name")
    account = F.coalesce(
        *(F.when(is_counterparty_account(side), side) for side in sides)
    )
    is_sampled = F.pmod(F.xxhash64("document_number"), F.lit(_HOLDOUT_MODULUS)) == 0
    return (
        lines.groupBy(*MENTION_COLUMNS)
        .agg(
            F.max(_match_key("account", account)).alias("account"),
            _match_key("amount", F.max(F.abs("amount_original")).cast("string")).alias(
                "amount"
            ),
            F.count("*").alias("line_count"),
        )
        .filter(
            F.col("account").isNotNull()
            | (F.trim(F.concat(name, "counterparty_nip")) != "")
        )
        .withColumns(
            {
                "name": _match_key("name", normalize_name(name)),
                "first_word": _match_key(
                    "first_word", F.lower(F.regexp_extract(name, r"[\p{L}\p{N}]+", 0))
                ),
                "tax_id": normalize_tax_id(F.col("counterparty_nip")),
            }
        )
        .withColumn(
            "is_identified", tax_id_status(F.col("tax_id")).isin("valid", "foreign")
        )
        .withColumn("on_trial", F.col("is_identified") & is_sampled)
    )


def _match_key(kind: str, value: Column) -> Column:
    """Return a hash of the kind and value, or null if the value is missing."""
    return F.nullif(
        F.xxhash64(F.lit(kind), or_blank(value)), F.xxhash64(F.lit(kind), F.lit(""))
    )


def _tag_match_key(kind: str, match_key: Column) -> Column:
    return F.struct(
        F.lit(1 << MATCH_KEY_KINDS.index(kind)).alias("kind"), match_key.alias("clue")
    )


def _context_match_keys() -> Column:
    return F.array(
        *(
            _tag_match_key(kind, F.col(kind))
            for kind in MATCH_KEY_KINDS
            if kind != "tax_id"
        )
    )


def _tax_id_match_keys() -> Column:
    """Return match keys for the full tax id and each single-character deletion. Ids one edit apart share a key."""
    tax_id = F.col("tax_id")
    positions = F.sequence(F.lit(0), F.length(tax_id))
    return F.transform(
        positions,
        lambda pos: _tag_match_key(
            "tax_id", _match_key("tax_id", _delete_character(tax_id, pos))
        ),
    )


def _delete_character(text: Column, index: Column) -> Column:
    return F.concat(F.left(text, index), F.substr(text, index + 2))


def _corrupt_tax_id(tax_id: Column) -> Column:
    """Corrupt a holdout tax id: blank it for half of the documents and delete one character for the rest."""
    position = F.pmod(F.hash("document_number"), F.length(tax_id) * 2)
    return F.when(
        position < F.length(tax_id), _delete_character(tax_id, position)
    ).otherwise("")


def _pointers(identified: DataFrame) -> DataFrame:
    """Map each match key to its majority firm, both with (``overall``) and without (``off_trial``) the holdout."""
    count_columns = {"overall": F.lit(1), "off_trial": (~F.col("on_trial")).cast("int")}
    with_counts = identified.withColumns(count_columns)
    sum_exprs = [F.sum(name).alias(name) for name in count_columns]
    firm_counts = with_counts.groupBy("tax_id").agg(*sum_exprs)
    match_keys = with_counts.select(
        *firm_counts.columns, F.inline(_context_match_keys())
    ).union(firm_counts.select("*", F.inline(_tax_id_match_keys())))
    key_counts = (
        match_keys.dropna(subset="clue").groupBy("clue", "tax_id").agg(*sum_exprs)
    )

    def majority_firm(count_column: str) -> Column:
        top_firm = F.max(F.struct(count_column, "tax_id"))
        return F.when(
            top_firm[count_column] * 2 > F.sum(count_column), top_firm["tax_id"]
        ).alias(count_column)

    return key_counts.groupBy("clue").agg(*map(majority_firm, count_columns))


def _find_candidates(mentions: DataFrame, firm_lookup: DataFrame) -> DataFrame:
    """Return the candidate firms for each mention, with ``evidence`` as a bitmask of the matching key kinds."""
    match_keys = mentions.select(
        *MENTION_COLUMNS,
        "on_trial",
        F.inline(F.concat(_context_match_keys(), _tax_id_match_keys())),
    )
    firm = F.when(F.col("on_trial"), F.col("off_trial")).otherwise(F.col("overall"))
    matches = lookup_join(match_keys, firm_lookup, ["clue"]).filter(firm.isNotNull())
    return matches.groupBy(*MENTION_COLUMNS, "on_trial", firm.alias("firm")).agg(
        F.bit_or("kind").alias("evidence")
    )
