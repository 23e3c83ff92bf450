"""Molecule keys of many molecule graphs at once, by colour refinement.

The atoms of a batch lie one after another in flat arrays, so a round costs a few
array operations for all molecules together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_P1, _P2, _P3, _P4, _P5 = map(np.uint64, (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5,
))
_SEED = 42


def _times(word: int, prime: np.uint64) -> np.uint64:
    return np.uint64(word * int(prime) % 2**64)


def _rotate(h: np.ndarray, bits: int) -> np.ndarray:
    return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))


def _hash_long(values: np.ndarray, seeds) -> np.ndarray:
    """XXH64 of signed 64-bit numbers, each with its own seed, as Spark's ``xxhash64``."""
    h = seeds + _P5 + np.uint64(8)
    h = h ^ (_rotate(values.view(np.uint64) * _P2, 31) * _P1)
    return _mix(_rotate(h, 27) * _P1 + _P4)


def _hash_int(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """XXH64 of signed 32-bit numbers."""
    word = values.astype(np.int32).view(np.uint32).astype(np.uint64)
    h = (seeds + _P5 + np.uint64(4)) ^ (word * _P1)
    return _mix(_rotate(h, 23) * _P2 + _P3)


def _hash_text(text: str, seeds: np.ndarray) -> np.ndarray:
    """XXH64 of one text of less than eight bytes with many seeds."""
    data = text.encode()
    h = seeds + _P5 + np.uint64(len(data))
    if len(data) >= 4:
        h = _rotate(h ^ _times(int.from_bytes(data[:4], "little"), _P1), 23) * _P2 + _P3
        data = data[4:]
    for byte in data:
        h = _rotate(h ^ _times(byte, _P5), 11) * _P1
    return _mix(h)


def _hash_texts(texts: pa.Array, seeds: np.ndarray) -> np.ndarray:
    """XXH64 of few different short texts."""
    coded = texts.dictionary_encode()
    codes, out = coded.indices.to_numpy(zero_copy_only=False), np.empty(len(seeds), np.uint64)
    for code, text in enumerate(coded.dictionary.to_pylist()):
        rows = codes == code
        out[rows] = _hash_text(text, seeds[rows])
    return out


def _distinct(labels: np.ndarray, molecule: np.ndarray, n: int) -> np.ndarray:
    """Number of different labels in every molecule."""
    order = np.lexsort((labels, molecule))
    label, owner = labels[order], molecule[order]
    first = np.r_[True, (label[1:] != label[:-1]) | (owner[1:] != owner[:-1])]
    return np.bincount(owner[first], minlength=n)


def ligand_keys(sizes: np.ndarray, element: pa.Array, charge: np.ndarray, isotope: np.ndarray, h_count: np.ndarray,
                ring_size: np.ndarray, chiral: pa.Array, degree: np.ndarray, neighbour: np.ndarray) -> list[str]:
    """Key of every molecule of a batch.

    ``sizes`` holds the molecules' numbers of atoms; the next six hold a value per atom (isotope
    -1: none), and ``neighbour`` the ``degree`` neighbours of each atom as positions in its molecule.

    Round 0 labels every atom by element, charge, isotope, hydrogens, heavy degree, smallest ring
    and stereo mark; bond orders are left out so aromatic and alternating spellings agree. Each
    round hashes an atom's label with the sorted labels of its neighbours. A molecule is final in
    the first round whose number of distinct labels does not grow; its key hashes the sorted final
    labels and the atom count, so it depends only on the molecule, never on the batch. A hydrogen
    written as an atom of its own is one more hydrogen of its neighbour.
    """
    n, n_atoms = len(sizes), int(sizes.sum())
    if not n:
        return []
    molecule = np.repeat(np.arange(n), sizes)
    start = np.cumsum(sizes) - sizes
    atom = np.repeat(np.arange(n_atoms), degree)
    neighbour = neighbour + start[molecule[atom]]

    hydrogen = pc.equal(element, "H").to_numpy(zero_copy_only=False)
    plain = hydrogen & (charge == 0) & (isotope == -1) & (degree == 1)
    plain[atom[plain[atom] & hydrogen[neighbour]]] = False
    heavy = ~plain[neighbour]
    atom, neighbour = atom[heavy], neighbour[heavy]
    near = np.bincount(atom, minlength=n_atoms)
    h = _hash_texts(element, _hash_text("atom", np.full(n_atoms, _SEED, np.uint64)))
    for column in (charge, isotope, h_count + degree - near, near, ring_size):
        h = _hash_int(column, h)
    labels = np.where(plain, 0, _hash_texts(chiral, h).view(np.int64))

    # Atoms of the same degree have their neighbours in one matrix.
    first = np.cumsum(near) - near
    groups = []
    for d in np.unique(near):
        atoms = np.flatnonzero((near == d) & ~plain)
        groups.append((atoms, neighbour[first[atoms][:, None] + np.arange(d)]))
    known, growing = np.full(n, -1), np.ones(n, bool)
    while True:
        rows = np.flatnonzero(growing[molecule])
        count = _distinct(labels[rows], molecule[rows], n)
        growing &= count > known
        if not growing.any():
            break
        known = np.where(growing, count, known)
        refined = labels.copy()
        for g, (atoms, around) in enumerate(groups):
            open_rows = growing[molecule[atoms]]
            if not open_rows.all():
                atoms, around = groups[g] = atoms[open_rows], around[open_rows]
            h = _hash_long(labels[atoms], np.uint64(_SEED))
            for column in np.sort(labels[around], axis=1).T:
                h = _hash_long(np.ascontiguousarray(column), h)
            refined[atoms] = h.view(np.int64)
        labels = refined

    kept = np.flatnonzero(~plain)
    kept = kept[np.lexsort((labels[kept], molecule[kept]))]
    texts = list(map(str, labels[kept].tolist()))
    ends = np.cumsum(np.bincount(molecule[kept], minlength=n)).tolist()
    keys, begin = [], 0
    for end in ends:
        text = f"{','.join(texts[begin:end])}#{end - begin}"
        keys.append("LIG" + hashlib.sha256(text.encode()).hexdigest()[:32])
        begin = end
    return keys
