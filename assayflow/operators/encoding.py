"""Sequence encodings: residue properties per position, absolute or as a
difference from the reference sequence.

Encodings depend only on the sequence, so they are computed once per distinct
normalised sequence (hundreds) and joined to rows by sequence, never per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayflow.functions.residues import AMINO_ACIDS, PROPERTIES, property_map
from assayflow.functions.text import normalize_sequence
from assayflow.session import cut_lineage


def distinct_sequences(df: DataFrame, column: str = "site_sequence") -> DataFrame:
    return df.select(normalize_sequence(column).alias("sequence")).distinct()


def _positions(sequences: DataFrame, reference: str | None = None) -> DataFrame:
    letters = F.split(F.col("sequence"), "")
    if reference is None:
        return sequences.select("sequence", F.posexplode(letters).alias("i", "aa")).withColumn(
            "position", F.col("i") + 1
        )
    ref = F.split(F.lit(reference), "")
    zipped = F.arrays_zip(letters.alias("aa"), ref.alias("ref"))
    return (
        sequences.select("sequence", F.posexplode(zipped).alias("i", "z"))
        .select("sequence", (F.col("i") + 1).alias("position"), F.col("z.aa").alias("aa"), F.col("z.ref").alias("ref"))
    )


def absolute_encode(sequences: DataFrame) -> DataFrame:
    """Long form: sequence, feature prot_pos{i}_{prop}, value."""
    pos = _positions(sequences)
    feats = F.array(*[
        F.struct(
            F.concat(F.lit("prot_pos"), F.col("position").cast("string"), F.lit(f"_{p}")).alias("feature"),
            F.try_element_at(property_map(p), F.col("aa")).alias("value"),
        )
        for p in PROPERTIES
    ])
    return pos.select("sequence", F.explode(feats).alias("f")).select("sequence", "f.feature", "f.value")


def delta_encode(sequences: DataFrame, reference: str) -> DataFrame:
    """Long form: sequence, feature pos{i}_changed / pos{i}_d{prop}, value."""
    pos = _positions(sequences, reference)

    def name(suffix: str):
        return F.concat(F.lit("pos"), F.col("position").cast("string"), F.lit(suffix))

    structs = [F.struct(name("_changed").alias("feature"), (F.col("aa") != F.col("ref")).cast("double").alias("value"))]
    for p in PROPERTIES:
        m = property_map(p)
        structs.append(F.struct(
            name(f"_d{p}").alias("feature"),
            (F.try_element_at(m, F.col("aa")) - F.try_element_at(m, F.col("ref"))).alias("value"),
        ))
    return pos.select("sequence", F.explode(F.array(*structs)).alias("f")).select("sequence", "f.feature", "f.value")


def delta_vectors(sequences: DataFrame, reference: str) -> DataFrame:
    """Wide form for learners: sequence and an array of 5L deltas in feature order."""
    letters = F.split(F.col("sequence"), "")
    ref = F.split(F.lit(reference), "")
    maps = [property_map(p) for p in PROPERTIES]

    def per_pos(z):
        vals = [(z["aa"] != z["ref"]).cast("double")]
        vals += [F.try_element_at(m, z["aa"]) - F.try_element_at(m, z["ref"]) for m in maps]
        return F.array(*vals)

    return sequences.select(
        "sequence",
        F.flatten(F.transform(F.arrays_zip(letters.alias("aa"), ref.alias("ref")), per_pos)).alias("x"),
    )


def sequence_check(sequences: DataFrame, seq_length: int) -> DataFrame:
    """Flags per sequence: wrong length, letters outside the twenty amino acids."""
    return sequences.select(
        "*",
        (F.length("sequence") != F.lit(seq_length)).alias("wrong_length"),
        F.col("sequence").rlike(f"[^{AMINO_ACIDS}]").alias("bad_letters"),
    )


def validate_sequences(usable: DataFrame) -> DataFrame:
    """One row checking the normalised sequences of usable rows.

    seq_length is the length of the most frequent normalised sequence (ties to
    the smallest string); rows of another length or with letters outside the
    twenty amino acids are counted, and ``valid`` is true when there are none.
    """
    norm = usable.select(normalize_sequence("site_sequence").alias("sequence"))
    # One row per sequence, read for the length, the check and its result.
    per_seq = cut_lineage(norm.groupBy("sequence").agg(F.count(F.lit(1)).alias("n")))
    top = per_seq.orderBy(F.desc("n"), F.asc("sequence")).limit(1).select(F.length("sequence").alias("seq_length"))
    length = top.first()
    seq_length = 0 if length is None else int(length[0])
    flagged = sequence_check(per_seq, seq_length)
    return flagged.agg(
        F.lit(seq_length).cast("int").alias("seq_length"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("wrong_length"), F.col("n")).otherwise(0)), F.lit(0)).cast("long").alias("n_wrong_length"),
        F.coalesce(F.sum(F.when(F.col("bad_letters"), F.col("n")).otherwise(0)), F.lit(0)).cast("long").alias("n_bad_letters"),
    ).withColumn("valid", (F.col("n_wrong_length") == 0) & (F.col("n_bad_letters") == 0))


def require_valid_sequences(check: DataFrame) -> int:
    """Fail unless the check row is valid; returns the sequence length."""
    row = check.first()
    if row is None or not row["valid"]:
        raise ValueError(f"active-site sequences differ in length or use unknown letters: {row}")
    return int(row["seq_length"])
