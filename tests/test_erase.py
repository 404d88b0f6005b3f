import pytest

from stridekit.plans.erase import PERSONAL, erase_athletes
from stridekit.session import remove_scratch, scratch_path
from stridekit.sources import tables
from stridekit.sources.files import path_exists

ATHLETE = 1000000007


def test_no_table_holds_erased_athletes(spark, odd_dir):
    out = scratch_path(spark, "erased")
    summary = {r.table_name: r for r in erase_athletes(spark, odd_dir, out, [ATHLETE]).collect()}
    ids = {r[0] for name, (key, named) in PERSONAL.items() if named
           for r in tables.read_table(spark, odd_dir, name).where(f"athlete_id = {ATHLETE}").select(key).collect()}
    for name, (key, named) in PERSONAL.items():
        before = tables.read_table(spark, odd_dir, name).select(key, *["athlete_id"] * named).collect()
        kept = [r for r in before if r[0] not in ids and not (named and r[1] == ATHLETE)]
        after = tables.read_table(spark, out, name)
        assert sorted(map(str, after.select(key, *["athlete_id"] * named).collect())) == sorted(map(str, kept))
        assert (summary[name].rows_removed, summary[name].rows_kept) == (len(before) - len(kept), len(kept))
    again = erase_athletes(spark, out, scratch_path(spark, "erased"), [ATHLETE])
    assert {r.rows_removed for r in again.collect()} == {0}
    with pytest.raises(Exception, match="(?i)already exists"):
        erase_athletes(spark, odd_dir, out, [ATHLETE])


def test_staged_copies_can_be_removed(spark, sf0001):
    out = scratch_path(spark, "erased")
    erase_athletes(spark, sf0001, out, [ATHLETE, 5])
    remove_scratch(spark)
    assert not path_exists(spark, out)
