from contextlib import ExitStack

import pytest

from hirelake.session import temporary_setting


@pytest.mark.parametrize("original", [None, "9"])
@pytest.mark.parametrize(("ends_first", "remaining"), [(0, "2"), (1, "1")])
def test_overlapping_overrides_restore_original_setting(
    spark, original, ends_first, remaining
):
    key = f"hirelake.test.overlap.{original}.{ends_first}"
    if original:
        spark.conf.set(key, original)
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(temporary_setting(spark, key, 1))
        second.enter_context(temporary_setting(spark, key, 2))
        (first, second)[ends_first].close()
        assert spark.conf.get(key, None) == remaining
    assert spark.conf.get(key, None) == original
