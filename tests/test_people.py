"""People linked across installations, against comparing all pairs of names."""

from __future__ import annotations

import random
import unicodedata

import pytest

from conftest import rows_of
from fleetfold.jobs.people import link_people
from fleetfold.sources.tables import FleetTables


def key(name: str | None) -> str:
    return "".join(c for c in "".join(c.lower() for c in name or "") if unicodedata.category(c)[0] in "LN")


def one_letter_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    start = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return len(b) - len(a) < 2 and a[start + (len(a) == len(b)):] == b[start + 1:]


def compare_all(users: list[tuple]) -> list[tuple]:
    people = [({(k, i)}, {key(name)}) for k, i, name in users if i > 5 and key(name)]
    merged: dict[str, set] = {}
    for accounts, (name,) in people:
        merged.setdefault(name, set()).update(accounts)
    group = {name: name for name in merged}
    names = sorted(merged)

    def root(name: str) -> str:
        while group[name] != name:
            name = group[name]
        return name

    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if min(len(a), len(b)) >= 8 and abs(len(a) - len(b)) < 2 and one_letter_apart(a, b):
                group[root(b)] = root(a)
    whole: dict[str, set] = {}
    for name, accounts in merged.items():
        whole.setdefault(root(name), set()).update(accounts)
    return sorted((*account, *min(accounts), len(accounts)) for accounts in whole.values() for account in accounts)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_given_users(spark, request, root_name):
    t = FleetTables(spark, request.getfixturevalue(root_name))
    users = [(r.installation_id, r.id, r.name) for r in t.users.collect()]
    assert rows_of(link_people(t)) == sorted(compare_all(users), key=repr)


def test_slips_chains_and_a_very_common_name(spark, tiny):
    draw, names = random.Random(4), ["", None, " - ", "Ann", "Anne", "ΟΔΥΣΣΕΥΣ", "οδυσσευς", "İbrahim Çelik", "ibrahim celik"]
    for _ in range(25):  # made-up names with up to three slips each
        base = "".join(draw.choices("abcé1", k=draw.randint(5, 14)))
        for _ in range(12):
            name = list(base)
            for _ in range(draw.randint(0, 3)):
                k = draw.randrange(len(name))
                name[k:k + draw.randint(0, 1)] = draw.choices("abcé1 .", k=draw.randint(0, 1))
            names.append("".join(name).upper() if draw.random() < 0.3 else "".join(name))
    users = [(k % 5 + 1, k + 3, name) for k, name in enumerate([*names, *["John Q. Smith"] * 3000])]
    root = tiny(users=(users, "installation_id int, id bigint, name string"))
    assert rows_of(link_people(FleetTables(spark, root))) == sorted(compare_all(users), key=repr)
