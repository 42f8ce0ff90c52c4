"""Recommended products are untried, ranked without gaps, and tried later more often than others."""

from collections import defaultdict

from trialcart.models import recommend
from trialcart.sources.tables import retail_tables


def test_recommended_products(spark, smoke_dir, tmp_path, monkeypatch):
    lines = retail_tables(spark, smoke_dir).transactions
    recommend.fit_recommender(lines, str(tmp_path / "all"), 91, 0)
    found = sorted(map(tuple, recommend.recommend(spark, str(tmp_path / "all")).collect()))
    before, after = set(), set()
    for household, product, week in lines.select("household_key", "PRODUCT_ID", "WEEK_NO").collect():
        (before if week <= 91 else after).add((household, product))
    households, products = ({pair[i] for pair in before} for i in (0, 1))
    ranks = defaultdict(list)
    for household, rank, product, score in found:
        ranks[household].append((rank, product, score))
    tried = {household: sum(h == household for h, _ in before) for household in households}
    for household in households:
        rows = ranks[household]
        assert [r[0] for r in rows] == list(range(1, min(10, len(products) - tried[household]) + 1))
        assert rows == sorted(rows, key=lambda r: (-r[2], r[1])) and len({r[1] for r in rows}) == len(rows)
        assert not {(household, r[1]) for r in rows} & before
    hits = sum((household, product) in after for household, _, product, _ in found) / len(found)
    new = {(h, p) for h, p in after - before if h in households and p in products}
    assert hits > len(new) / (len(households) * len(products) - len(before))

    monkeypatch.setattr(recommend, "PRODUCT_BLOCK", 7)
    monkeypatch.setattr(recommend, "HOUSEHOLD_BLOCK", 3)
    recommend.fit_recommender(lines.filter("WEEK_NO <= 91"), str(tmp_path / "early"), 91, 0)
    assert sorted(map(tuple, recommend.recommend(spark, str(tmp_path / "early")).collect())) == found


def test_no_purchases(spark, smoke_dir, tmp_path):
    recommend.fit_recommender(retail_tables(spark, smoke_dir).transactions, str(tmp_path), 0, 0)
    assert recommend.recommend(spark, str(tmp_path)).count() == 0
