"""Similar lines within groups of candidates, against the plain definition."""

from __future__ import annotations

import random

import pyarrow as pa

from airlens.llm import lines


def _clusters(links):
    """Sets of names that links connect."""
    found = []
    for a, b in links:
        joined = [c for c in found if a in c or b in c]
        found = [c for c in found if c not in joined] + [set().union({a, b}, *joined)]
    return sorted(map(sorted, found))


def test_pairs_and_larger_groups_link_by_their_shingles(monkeypatch):
    monkeypatch.setattr(lines, "_CHARS_AT_ONCE", 500)  # several parts in a batch
    rng = random.Random(3)
    rows = []
    for bucket in range(300):
        words = [rng.choice("red green blue grey black white".split()) + str(rng.randrange(50)) for _ in range(rng.randint(1, 30))]
        for _ in range(rng.choice([1, 2, 2, 2, 3, 6])):
            own = list(words)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = f"é{rng.randrange(99)}"
            rows.append((bucket, len(rows), " ".join(own)))
    table = pa.table(dict(zip(["bucket", "line", "content"], map(list, zip(*rows)))))
    got = [tuple(r.values()) for batch in lines._similar_lines(iter(table.to_batches(70))) for r in batch.to_pylist()]
    sets = [lines.shingles(content) for _, _, content in rows]
    expected = [
        (i, j) for i, j in ((i, j) for i in range(len(rows)) for j in range(i)) if rows[i][0] == rows[j][0]
        and len(sets[i] & sets[j]) >= lines.SIMILARITY * len(sets[i] | sets[j])
    ]
    assert len(expected) > 50
    assert _clusters(got) == _clusters(expected)
    assert not list(lines._similar_lines(iter([])))
