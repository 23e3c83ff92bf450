"""Physico-chemical properties of the twenty amino-acid residues.

Property order is hydro, charge, arom, polar. hydro is the Kyte-Doolittle
hydropathy index; charge is -1 for D and E, +1 for K and R; arom marks F, H, W
and Y; polar marks D, E, H, K, N, Q, R, S, T, W and Y.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

AMINO_ACIDS = "ACDEFGHIKLMNPQRSTVWY"
PROPERTIES = ("hydro", "charge", "arom", "polar")

# Kyte-Doolittle hydropathy per residue letter.
HYDRO = {
    "A": 1.8, "C": 2.5, "D": -3.5, "E": -3.5, "F": 2.8, "G": -0.4, "H": -3.2,
    "I": 4.5, "K": -3.9, "L": 3.8, "M": 1.9, "N": -3.5, "P": -1.6, "Q": -3.5,
    "R": -4.5, "S": -0.8, "T": -0.7, "V": 4.2, "W": -0.9, "Y": -1.3,
}
CHARGE = {"D": -1.0, "E": -1.0, "K": 1.0, "R": 1.0}
AROMATIC = set("FHWY")
POLAR = set("DEHKNQRSTWY")


def residue_table() -> dict[str, tuple[float, float, float, float]]:
    """Letter -> (hydro, charge, arom, polar)."""
    return {
        a: (HYDRO[a], CHARGE.get(a, 0.0), 1.0 if a in AROMATIC else 0.0, 1.0 if a in POLAR else 0.0)
        for a in AMINO_ACIDS
    }


def property_map(prop: str) -> Column:
    """A literal map letter -> property value, evaluated JVM-side."""
    idx = PROPERTIES.index(prop)
    table = residue_table()
    return F.create_map(*chain.from_iterable((F.lit(a), F.lit(v[idx])) for a, v in table.items()))


def feature_names_delta(length: int) -> list[str]:
    names = []
    for i in range(1, length + 1):
        names.append(f"pos{i}_changed")
        names.extend(f"pos{i}_d{p}" for p in PROPERTIES)
    return names


def feature_names_absolute(length: int) -> list[str]:
    return [f"prot_pos{i}_{p}" for i in range(1, length + 1) for p in PROPERTIES]
