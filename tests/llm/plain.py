"""The same results by plain Python, row by row, for tables that fit in memory."""

from __future__ import annotations

import hashlib

WHITE = " \t\n\x0b\x0c\r"


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(values: tuple) -> str:
    return sha256(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node above ``nodes``, and for each of them the digests left and right of its way there."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        families = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for family in families:
            for own in family:
                for i in below[own]:
                    paths[i].append(("".join(nodes[k] for k in family if k < own),
                                     "".join(nodes[k] for k in family if k > own)))
        below = [[i for k in family for i in below[k]] for family in families]
        nodes = [sha256(*[nodes[k] for k in family]) for family in families]
    return nodes[0], paths


def manifest(rows: list[tuple], changed: dict) -> dict:
    """Per key (first value; the second is the group): leaf, subroot, root, digest of the proof, folded root, verified.

    ``changed`` holds the present values of keys whose row is another one now.
    """
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(row[1], []).append(row)
    tops = [climb([leaf(row) for row in members]) for members in groups.values()]
    root, above = climb([top for top, _ in tops])
    found = {}
    for members, (subroot, paths), rest in zip(groups.values(), tops, above):
        for row, path in zip(members, paths):
            node = leaf(changed.get(row[0], row))
            for left, right in path + rest:
                node = sha256(left, node, right)
            siblings = sha256(*[digest for step in path + rest for digest in step])
            found[row[0]] = (leaf(row), subroot, root, siblings, node, node == root)
    return found


def repair(turns: list[tuple[str, str]]) -> dict:
    """Faults and cheapest repair of turns (role, text), by keeping the best repair for each turn that can come last."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}
    faults, seen = [], set()
    for turn in turns:
        text = turn[1].strip(WHITE)
        faults.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)

    def with_inserted(best: dict) -> dict:
        for _ in range(3):
            for last, (cost, audit, lines) in list(best.items()):
                for role in set(follow[last]) & set("ua"):
                    new = (cost + 5, audit + "I", (*lines, names[role] + ":"))
                    best[role] = min(best.get(role, new), new)
        return best

    best = {"": (0, "", ())}
    for (role, text), fault in zip(turns, faults):
        options = []
        for last, (cost, audit, lines) in with_inserted(best).items():
            options.append((last, (cost + 2, audit + "D", lines)))
            if fault in ("", "truncated"):
                cost += 5 * (fault == "truncated")
                if role[:1] and role[0] in follow[last]:
                    options.append((role[0], (cost, audit + "K", (*lines, f"{role}:{text}"))))
                options += [(r, (cost + 1, audit + "R", (*lines, f"{names[r]}:{text}"))) for r in set(follow[last]) & set("ua")]
        best = {last: min(o for at, o in options if at == last) for last, _ in options}
    cost, audit, lines = min(o for last, o in with_inserted(best).items() if last in ("", "a"))
    initials = [role[:1] for role, _ in turns]
    return {"blank": faults.count("blank"), "duplicate": faults.count("duplicate"), "truncated": faults.count("truncated"),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": sha256("\n".join(lines))}
