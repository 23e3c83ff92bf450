"""Rings, neighbours and parts of one spelling, and the table rows made of them."""

import pyarrow as pa

from assayflow.functions.smiles import ATOM_FIELDS, molecule
from assayflow.operators.molecules import _describe_batches


def test_rings_at_the_end_of_chains():
    valid, _, parts, atoms, bonds, adjacency, incident = molecule("CCC1CC1CC2CCC2.O")
    assert valid and parts == 2
    size = ATOM_FIELDS.index("ring_size")
    assert [a[size] for a in atoms] == [0, 0, 3, 3, 3, 0, 4, 4, 4, 4, 0]
    assert adjacency[2] == [1, 3, 4] and adjacency[10] == []
    assert all({*bonds[p][:2]} == {i, j} for i, near in enumerate(adjacency) for p, j in zip(incident[i], near))


def test_rows_of_valid_and_invalid_spellings():
    rows = [r for b in _describe_batches([pa.record_batch([pa.array(["C1CC", "O", "CO"])], ["smiles"])]) for r in b.to_pylist()]
    assert [r["valid"] for r in rows] == [False, True, True]
    assert rows[0]["atoms"] is None and rows[0]["adjacency"] is None and rows[0]["reason"] == "unclosed ring"
    assert rows[1]["bonds"] == [] and rows[1]["adjacency"] == [[]]
    assert [a["h_count"] for a in rows[2]["atoms"]] == [3, 1] and rows[2]["incident"] == [[0], [0]]
