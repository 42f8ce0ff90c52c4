"""An updated table equals one built from all lines, and a delivery that comes again changes nothing."""

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from trialcart.plans.category import category_facts
from trialcart.plans.refresh import refresh_category_facts
from trialcart.sources.tables import retail_tables, write_new_table


def test_refresh_equals_a_full_build(spark, smoke_dir, tmp_path):
    t = retail_tables(spark, smoke_dir)
    late = F.xxhash64("ROW_ID") % 5 == 0  # late lines of all weeks, so some take the first purchase from stored rows
    first, second = t.transactions.filter(~late), t.transactions.filter(late)
    stored = write_new_table(category_facts(t.with_transactions(first)), str(tmp_path / "stored"))
    facts, changes = refresh_category_facts(stored, t, second, str(tmp_path / "second"))
    before, after, whole = ({r[0]: r for r in rows_of(x)} for x in (stored, facts, category_facts(t)))
    assert after == whole and len(after) == facts.count()
    kinds = {i: "added" if i not in before else "removed" if i not in after else "changed"
             for i in before.keys() | after.keys() if before.get(i) != after.get(i)}
    assert {r.ROW_ID: r.change for r in changes.collect()} == kinds and {"added", "changed"} <= set(kinds.values())
    again, none = refresh_category_facts(facts, t, second, str(tmp_path / "again"))
    assert rows_of(again) == rows_of(facts) and none.count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        refresh_category_facts(facts, t, second, str(tmp_path / "again"))
