"""Users matched by name, and users shared out to sellers."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from adoptlens.operators import matching, ownership
from adoptlens.plans import adoption


def test_common_words_change_no_match(spark):
    words = ["DROGARIA", "SAO", "JOAO", "CENTRAL", "NOVA", "REDE"]
    customers = [(i, "MG X", " ".join(w for k, w in enumerate(words) if i * 7 >> k & 1), "Drogaria " + words[i % 6] if i % 3 else None)
                 for i in range(60)]
    users = [(n, "MG X", n) for n in ["drogaria", "Drogaria São João", "nova-rede", "REDE CENTRAL REDE", "outra", "", None, "joao"]]
    users += [("elsewhere", "GO Y", "drogaria"), ("nowhere", None, "drogaria")]
    users = spark.createDataFrame(users, "label string, place string, platform_name string")
    customers = spark.createDataFrame(customers, "customer_id long, place string, legal_name string, trade_name string")
    rows = lambda common: sorted(map(tuple, matching.match_by_name(users, customers, common).collect()), key=str)
    # With 0 every word is common, with 1000 none is.
    assert rows(0) == rows(10) == rows(25) == rows(1000)
    assert [r[-1] for r in rows(10) if r[0] in ("elsewhere", "nowhere", "outra", "", None)] == [0] * 5


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.sampled_from("abcdef"), st.tuples(st.integers(1, 60), st.sets(st.integers(1, 7), min_size=1)), min_size=1))
def test_shares_are_even(groups):
    shares, loads = ownership.even_shares({g: n for g, (n, _) in groups.items()}, {g: sorted(s) for g, (_, s) in groups.items()})
    total = Counter()
    for group, (n, sellers) in groups.items():
        assert sum(shares[group].values()) == n
        total.update(shares[group])
        for seller, given_ in shares[group].items():
            assert seller in sellers
            assert not given_ or loads[seller] <= 1 + min(loads[s] for s in sellers)
    assert +total == +loads


def test_every_unowned_user_gets_one_seller(spark, odd_folder):
    rows = adoption.assign_unowned_users(spark, odd_folder).collect()
    wanted = adoption.opportunities(spark, odd_folder).where("seller_id is null").select(*ownership.USER).distinct().count()
    assert len(rows) == len({tuple(r)[:4] for r in rows}) == wanted
    loads = Counter(r.seller_id for r in rows)
    assert all(r.workload == loads[r.seller_id] for r in rows)
    assert sorted(map(tuple, adoption.assign_unowned_users(spark, odd_folder).collect()), key=str) == sorted(map(tuple, rows), key=str)
