"""Campaign tags one edit apart, against comparing every pair."""

from __future__ import annotations

import random
from collections import Counter

from events import BASE_MS, event, frame

from journeyline.operators.events import mistyped_tags


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_pairs_equal_comparing_all(spark):
    pick = random.Random(3)
    tags = ["".join(pick.choices("abé😀", k=pick.randint(1, 6))) for _ in range(150)]
    tags += [None, "", " ", "aab\t", "AAB", "newsletter", "newsleter", "newslettre", *["newsletter"] * 3]
    found = mistyped_tags(frame(spark, [event(i, BASE_MS, utm_source=t) for i, t in enumerate(tags)])).collect()
    seen = Counter(t.strip().lower() for t in tags if t and t.strip())
    rank = lambda t: (-seen[t], t.encode())
    due = {(a, seen[a], b, seen[b]) for a in seen for b in seen if one_edit(a, b) and rank(a) > rank(b)}
    assert set(map(tuple, found)) == due and len(found) == len(due)
    assert ("newsleter", 1, "newsletter", 4) in due and not any(r["tag"] == "newslettre" for r in found)
