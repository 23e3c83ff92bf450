"""Per-spelling molecule graph from SMILES text.

This is the small per-row helper behind the molecule jobs: it turns one SMILES
string into atoms and bonds and checks grammar, valence and the alternating
(Kekule) bond assignment of aromatic rings. It is pure Python on one short
string; Spark applies it to
the distinct spellings of a table in Arrow batches (``operators.molecules``),
and every table-level computation happens in Spark.
"""

from __future__ import annotations

import re

# Element symbols of the periodic table, in order of atomic number.
ELEMENTS = (
    "H He Li Be B C N O F Ne Na Mg Al Si P S Cl Ar K Ca Sc Ti V Cr Mn Fe Co Ni Cu Zn Ga Ge As Se Br Kr "
    "Rb Sr Y Zr Nb Mo Tc Ru Rh Pd Ag Cd In Sn Sb Te I Xe Cs Ba La Ce Pr Nd Pm Sm Eu Gd Tb Dy Ho Er Tm Yb "
    "Lu Hf Ta W Re Os Ir Pt Au Hg Tl Pb Bi Po At Rn Fr Ra Ac Th Pa U Np Pu Am Cm Bk Cf Es Fm Md No Lr Rf "
    "Db Sg Bh Hs Mt Ds Rg Cn Nh Fl Mc Lv Ts Og"
).split()
ATOMIC_NUMBER = {s: i + 1 for i, s in enumerate(ELEMENTS)}

# Allowed valences of neutral atoms, lowest first; a charged atom takes the
# valences of the element with atomic number Z - charge (N+ like C, O- like F).
VALENCES = {
    "H": (1,), "B": (3,), "C": (4,), "N": (3,), "O": (2,), "F": (1,),
    "P": (3, 5), "S": (2, 4, 6), "Cl": (1,), "Br": (1,), "I": (1,),
}
_VALENCE_BY_Z = {ATOMIC_NUMBER[s]: v for s, v in VALENCES.items()}

# Atoms that may be written without brackets, and their aromatic forms.
ORGANIC = {"B", "C", "N", "O", "P", "S", "F", "Cl", "Br", "I"}
AROMATIC = {"b": "B", "c": "C", "n": "N", "o": "O", "p": "P", "s": "S", "se": "Se", "as": "As", "te": "Te"}

BOND_ORDER = {"-": 1.0, "=": 2.0, "#": 3.0, "$": 4.0, ":": 1.5, "/": 1.0, "\\": 1.0}

_TOKEN = re.compile(r"(\[[^\[\]]*\])|(Br|Cl|B|C|N|O|P|S|F|I|b|c|n|o|p|s)|(%\d\d|\d)|([-=#$:/\\])|([().])")
_BRACKET = re.compile(
    r"^\[(\d+)?(se|as|te|[bcnops]|[A-Z][a-z]?|\*)"
    r"(@@?(?:TH[12]|AL[12]|SP[123]|TB\d\d?|OH\d\d?)?)?"
    r"(H\d?)?((?:\+\d+|-\d+|\++|-+))?(?::\d+)?\]$"
)


class InvalidSmiles(ValueError):
    pass


def _valences(element: str, charge: int):
    if charge == 0:
        return VALENCES.get(element)
    z = ATOMIC_NUMBER.get(element)
    return None if z is None else _VALENCE_BY_Z.get(z - charge)


def _parse_bracket(text: str) -> dict:
    m = _BRACKET.match(text)
    if not m:
        raise InvalidSmiles("bracket atom")
    iso, sym, chiral, hs, chg = m.groups()
    if sym == "*":
        element, aromatic = "*", False
    elif sym in AROMATIC:
        element, aromatic = AROMATIC[sym], True
    elif sym in ATOMIC_NUMBER:
        element, aromatic = sym, False
    else:
        raise InvalidSmiles("element")
    h = 0 if hs is None else (1 if hs == "H" else int(hs[1:]))
    charge = 0
    if chg:
        sign = 1 if chg[0] == "+" else -1
        charge = sign * (int(chg[1:]) if chg[1:].isdigit() else len(chg))
    return {
        "element": element, "aromatic": aromatic, "charge": charge,
        "isotope": int(iso) if iso else None, "h": h, "bracket": True, "chiral": chiral or "",
    }


def _tokens(text: str):
    pos = 0
    for m in _TOKEN.finditer(text):
        if m.start() != pos:
            raise InvalidSmiles("character")
        pos = m.end()
        yield m
    if pos != len(text):
        raise InvalidSmiles("character")


def build_graph(text: str):
    """Atoms (dicts) and bonds ({(a, b): order}) of a SMILES string, a < b."""
    atoms: list[dict] = []
    bonds: dict[tuple[int, int], float] = {}
    prev = None
    pending = None
    stack: list[int] = []
    rings: dict[int, tuple[int, str | None]] = {}
    last = None  # kind of the previous token

    def add_bond(a: int, b: int, symbol: str | None):
        if a == b:
            raise InvalidSmiles("self bond")
        key = (a, b) if a < b else (b, a)
        if key in bonds:
            raise InvalidSmiles("duplicate bond")
        if symbol is None:
            order = 1.5 if atoms[a]["aromatic"] and atoms[b]["aromatic"] else 1.0
        else:
            order = BOND_ORDER[symbol]
        bonds[key] = order

    for m in _tokens(text):
        bracket, organic, ring, bond, punct = m.groups()
        if bracket or organic:
            if bracket:
                atom = _parse_bracket(bracket)
            elif organic in AROMATIC:
                atom = {"element": AROMATIC[organic], "aromatic": True, "charge": 0, "isotope": None,
                        "h": None, "bracket": False, "chiral": ""}
            else:
                atom = {"element": organic, "aromatic": False, "charge": 0, "isotope": None,
                        "h": None, "bracket": False, "chiral": ""}
            atoms.append(atom)
            idx = len(atoms) - 1
            if prev is not None:
                add_bond(prev, idx, pending)
            elif pending is not None:
                raise InvalidSmiles("dangling bond")
            pending = None
            prev = idx
            last = "atom"
        elif bond:
            if prev is None or pending is not None:
                raise InvalidSmiles("dangling bond")
            pending = bond
            last = "bond"
        elif ring:
            ring = int(ring.lstrip("%"))
            if prev is None or last not in ("atom", "ring", "bond"):
                raise InvalidSmiles("ring digit")
            if ring in rings:
                other, symbol = rings.pop(ring)
                if symbol is not None and pending is not None and symbol != pending:
                    raise InvalidSmiles("ring bond")
                add_bond(other, prev, pending if pending is not None else symbol)
            else:
                rings[ring] = (prev, pending)
            pending = None
            last = "ring"
        elif punct == "(":
            if prev is None or last in ("open", "bond"):
                raise InvalidSmiles("branch")
            stack.append(prev)
            last = "open"
        elif punct == ")":
            if not stack or pending is not None or last == "open":
                raise InvalidSmiles("branch")
            prev = stack.pop()
            last = "close"
        else:  # "."
            if pending is not None or prev is None or stack:
                raise InvalidSmiles("dot")
            prev = None
            last = "dot"
    if stack:
        raise InvalidSmiles("unclosed branch")
    if rings:
        raise InvalidSmiles("unclosed ring")
    if pending is not None:
        raise InvalidSmiles("dangling bond")
    if last == "dot":
        raise InvalidSmiles("dot")
    if not atoms:
        raise InvalidSmiles("empty")
    return atoms, bonds


def _adjacency(n: int, bonds) -> list[list[int]]:
    adj: list[list[int]] = [[] for _ in range(n)]
    for a, b in bonds:
        adj[a].append(b)
        adj[b].append(a)
    return adj


def ring_bonds(adj: list[list[int]], bonds) -> set:
    """Bonds on a cycle: every bond that is not a bridge (iterative Tarjan).

    Chains are taken off from their ends first: most atoms are in none or in a short one.
    """
    n = len(adj)
    left = [len(near) for near in adj]
    ends = [i for i in range(n) if left[i] == 1]
    for v in ends:
        left[v] = 0
        for w in adj[v]:
            if left[w]:
                left[w] -= 1
                if left[w] == 1:
                    ends.append(w)
    bonds = [(a, b) for a, b in bonds if left[a] and left[b]]
    if not bonds:
        return set()
    adj = _adjacency(n, bonds)
    disc = [-1] * n
    low = [0] * n
    bridges = set()
    t = 0
    for root in range(n):
        if disc[root] != -1 or not adj[root]:
            continue
        disc[root] = low[root] = t
        t += 1
        stack = [(root, -1, iter(adj[root]))]
        while stack:
            v, parent, it = stack[-1]
            advanced = False
            for w in it:
                if w == parent:
                    continue
                if disc[w] == -1:
                    disc[w] = low[w] = t
                    t += 1
                    stack.append((w, v, iter(adj[w])))
                    advanced = True
                    break
                low[v] = min(low[v], disc[w])
            if not advanced:
                stack.pop()
                if stack:
                    u = stack[-1][0]
                    low[u] = min(low[u], low[v])
                    if low[v] > disc[u]:
                        bridges.add((u, v) if u < v else (v, u))
    return {k for k in bonds if k not in bridges}


def components(n: int, bonds) -> int:
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in bonds:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    return len({find(i) for i in range(n)})


def perfect_matching(neighbours: dict[int, list[int]]) -> dict[int, int] | None:
    """Partner of every vertex so that all are paired along edges, or None if impossible.

    Edmonds' algorithm: pair greedily, then lengthen the pairing along alternating
    paths; an odd cycle met on the way counts as one vertex.
    """
    mate: dict[int, int] = {}
    for v in neighbours:
        if v not in mate:
            free = next((w for w in neighbours[v] if w not in mate), None)
            if free is not None:
                mate[v], mate[free] = free, v
    for root in neighbours:
        if root not in mate and not _augment(root, neighbours, mate):
            return None
    return mate


def _augment(root: int, neighbours: dict[int, list[int]], mate: dict[int, int]) -> bool:
    """Pair ``root`` by flipping an alternating path from it to another free vertex."""
    parent: dict[int, int] = {}
    base = {v: v for v in neighbours}
    reached, queue = {root}, [root]

    def meeting(a: int, b: int) -> int:
        above = {base[a]}
        while base[a] in mate:
            a = parent[mate[base[a]]]
            above.add(base[a])
        while base[b] not in above:
            b = parent[mate[base[b]]]
        return base[b]

    def climb(v: int, top: int, child: int) -> set[int]:
        cycle = set()
        while base[v] != top:
            cycle |= {base[v], base[mate[v]]}
            parent[v], child = child, mate[v]
            v = parent[child]
        return cycle

    for v in queue:
        for w in neighbours[v]:
            if base[v] == base[w] or mate.get(v) == w:
                continue
            if w in reached:
                top = meeting(v, w)
                cycle = climb(v, top, w) | climb(w, top, v)
                for u in neighbours:
                    if base[u] in cycle:
                        base[u] = top
                        if u not in reached:
                            reached.add(u)
                            queue.append(u)
            elif w not in parent:
                parent[w] = v
                if w in mate:
                    reached.add(mate[w])
                    queue.append(mate[w])
                    continue
                end: int | None = w
                while end is not None:
                    before = parent[end]
                    after = mate.get(before)
                    mate[end], mate[before] = before, end
                    end = after
                return True
    return False


def kekulize(atoms, bonds) -> dict:
    """Orders with each aromatic bond set to 1 or 2 so that every aromatic atom
    that lacks a double bond gets exactly one. Raises if impossible."""
    arom_bonds = [k for k, o in bonds.items() if o == 1.5]
    if not arom_bonds and not any(a["aromatic"] for a in atoms):
        return dict(bonds)
    n = len(atoms)
    single_sum = [0.0] * n
    has_double = [False] * n
    for (a, b), o in bonds.items():
        v = 1.0 if o == 1.5 else o
        single_sum[a] += v
        single_sum[b] += v
        if o >= 2:
            has_double[a] = has_double[b] = True
    need = [False] * n
    for i, at in enumerate(atoms):
        if not at["aromatic"] or has_double[i]:
            continue
        s = single_sum[i] + (at["h"] or 0)
        vals = _valences(at["element"], at["charge"])
        if vals is None:
            continue
        if at["bracket"]:
            need[i] = s + 1 <= max(vals)
        else:
            fit = [v for v in vals if v >= s]
            need[i] = bool(fit) and fit[0] - s >= 1
    cand: dict[int, list[int]] = {i: [] for i in range(n) if need[i]}
    for a, b in arom_bonds:
        if need[a] and need[b]:
            cand[a].append(b)
            cand[b].append(a)
    mate = perfect_matching(cand)
    if mate is None:
        raise InvalidSmiles("kekulize")
    out = dict(bonds)
    for a, b in arom_bonds:
        out[(a, b)] = 2.0 if mate.get(a) == b else 1.0
    return out


def hydrogens(atoms, kekule) -> list[int]:
    """Hydrogen count per atom; raises when an atom exceeds its valence."""
    n = len(atoms)
    total = [0.0] * n
    for (a, b), o in kekule.items():
        total[a] += o
        total[b] += o
    out = []
    for i, at in enumerate(atoms):
        vals = _valences(at["element"], at["charge"])
        if at["bracket"]:
            if vals is not None and total[i] + at["h"] > max(vals):
                raise InvalidSmiles("valence")
            out.append(at["h"])
        else:
            fit = [v for v in vals if v >= total[i]]
            if not fit:
                raise InvalidSmiles("valence")
            out.append(int(fit[0] - total[i]))
    return out


def _shortest_ring(adj: list[list[int]], a: int, b: int) -> list[int]:
    """Atoms of a smallest ring through the ring bond a-b."""
    before = {a: a}
    queue = [a]
    for v in queue:
        for w in adj[v]:
            if w in before or (v == a and w == b):
                continue
            before[w] = v
            queue.append(w)
        if b in before:
            break
    path = [b]
    while path[-1] != a:
        path.append(before[path[-1]])
    return path


def aromatic_bonds(atoms, kekule, smallest: dict) -> set:
    """Bonds of aromatic rings, told from the graph and not from how the text is written, so
    that lower-case and alternating spellings agree.

    By Hueckel's rule a ring, or two rings that share a bond, is aromatic if every atom can
    take part and they bring 4n + 2 electrons. ``smallest`` holds a smallest ring of every ring bond.
    """
    partner = {}
    for (a, b), order in kekule.items():
        if order == 2.0:
            partner[a], partner[b] = b, a

    def electrons(i: int) -> int | None:
        element, charge = atoms[i]["element"], atoms[i]["charge"]
        if i in partner:
            j = partner[i]
            if ((i, j) if i < j else (j, i)) in smallest:
                return 1
            return 0 if element == "C" and atoms[j]["element"] in ("N", "O", "S") else None
        if element == "C":
            return {-1: 2, 1: 0}.get(charge)
        if element in ("N", "P", "As", "O", "S", "Se", "Te"):
            return 2 if charge <= 0 else None
        return 0 if element == "B" else None

    rings = {}
    for ring in smallest.values():
        sides = frozenset((a, b) if a < b else (b, a) for a, b in zip(ring, ring[1:] + ring[:1]))
        if sides not in rings:
            rings[sides] = {i: electrons(i) for i in ring}
    rings = {sides: brings for sides, brings in rings.items() if None not in brings.values()}
    rule = lambda brings: sum(brings.values()) % 4 == 2
    found = {side for sides, brings in rings.items() if rule(brings) for side in sides}
    sharing: dict = {}
    for sides in rings:
        for side in sides:
            sharing.setdefault(side, []).append(sides)
    for group in sharing.values():
        for one in group:
            for other in group:
                if one != other and not (one | other) <= found and rule(rings[one] | rings[other]):
                    found |= one | other
    return found


ATOM_FIELDS = ("atom_index", "element", "aromatic", "charge", "isotope", "h_count", "degree", "ring_size", "chiral", "in_aromatic_ring")
BOND_FIELDS = ("atom_a", "atom_b", "order", "kekule_order", "in_ring", "resonance_order")


def _checked_graph(text: str) -> tuple:
    """Atoms, bonds, bond orders with alternating aromatic rings and hydrogen counts of a valid spelling."""
    atoms, bonds = build_graph(text)
    kek = kekulize(atoms, bonds)
    return atoms, bonds, kek, hydrogens(atoms, kek)


def _rings(adj: list[list[int]], bonds) -> tuple[dict, list[int]]:
    """A smallest ring of every ring bond, and the size of the smallest ring through each atom (0: none)."""
    ring_size = [0] * len(adj)
    smallest = {}
    in_ring = ring_bonds(adj, bonds)
    if in_ring:
        ring_adj = _adjacency(len(adj), [k for k in bonds if k in in_ring])
        for a, b in in_ring:
            ring = smallest[a, b] = _shortest_ring(ring_adj, a, b)
            for x in (a, b):
                if not ring_size[x] or len(ring) < ring_size[x]:
                    ring_size[x] = len(ring)
    return smallest, ring_size


def key_graph(text: str) -> tuple | None:
    """What a molecule's key depends on, or None for an invalid spelling: the atoms' elements,
    charges, isotopes (-1: none), hydrogen counts, smallest rings, stereo marks and neighbours."""
    try:
        atoms, bonds, _, hs = _checked_graph(text)
    except InvalidSmiles:
        return None
    adjacency = _adjacency(len(atoms), bonds)
    return (
        [a["element"] for a in atoms], [a["charge"] for a in atoms],
        [-1 if a["isotope"] is None else a["isotope"] for a in atoms], hs,
        _rings(adjacency, bonds)[1], [a["chiral"] for a in atoms], adjacency,
    )


def molecule(text: str) -> tuple:
    """Everything the molecule jobs need about one spelling.

    Returns valid, reason, number of components, atoms (tuples of ``ATOM_FIELDS`` in written
    order, with the smallest ring through each atom and its stereo mark), bonds (tuples of
    ``BOND_FIELDS``, atom_a < atom_b, sorted), and for each atom its neighbours and the
    positions of its bonds. Molecule identity is computed from these by
    ``operators.molecules.ligand_identity``.
    """
    try:
        atoms, bonds, kek, hs = _checked_graph(text)
    except InvalidSmiles as exc:
        return False, str(exc), None, None, None, None, None
    n = len(atoms)
    smallest, ring_size = _rings(_adjacency(n, bonds), bonds)
    aromatic = aromatic_bonds(atoms, kek, smallest) if smallest else smallest
    aromatic_atoms = {i for bond in aromatic for i in bond}
    # Bonds are sorted, so every atom's neighbours come in order.
    bond_rows = []
    adjacency: list[list[int]] = [[] for _ in range(n)]
    incident: list[list[int]] = [[] for _ in range(n)]
    for position, key in enumerate(sorted(bonds)):
        a, b = key
        adjacency[a].append(b)
        adjacency[b].append(a)
        incident[a].append(position)
        incident[b].append(position)
        bond_rows.append((a, b, bonds[key], kek[key], key in smallest, 1.5 if key in aromatic else kek[key]))
    atom_rows = [
        (i, a["element"], a["aromatic"], a["charge"], a["isotope"], hs[i], len(adjacency[i]), ring_size[i], a["chiral"], i in aromatic_atoms)
        for i, a in enumerate(atoms)
    ]
    parts = components(n, bonds) if "." in text else 1
    return True, None, parts, atom_rows, bond_rows, adjacency, incident


def describe(text: str) -> dict:
    """``molecule`` with names: atoms and bonds are dictionaries."""
    valid, reason, parts, atoms, bonds, adjacency, incident = molecule(text)
    named = lambda fields, rows: rows and [dict(zip(fields, r)) for r in rows]
    return {"valid": valid, "reason": reason, "n_components": parts, "atoms": named(ATOM_FIELDS, atoms),
            "bonds": bonds if bonds == [] else named(BOND_FIELDS, bonds), "adjacency": adjacency, "incident": incident}
