"""Tests that sizing tasks by row count restores the session configuration."""

import pytest

from tillroll.sources.sizing import (
    DEFAULT_TASK_ROWS,
    SHUFFLE_PARTITIONS_SETTING,
    sized_tasks,
)


def test_small_row_count_leaves_config_unchanged(spark):
    original_conf = spark.conf.getAll
    with sized_tasks(spark, DEFAULT_TASK_ROWS):
        assert spark.conf.getAll == original_conf


def test_config_is_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), sized_tasks(spark, 1000 * DEFAULT_TASK_ROWS):
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "1000"
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_overlapping_contexts_can_exit_in_any_order(spark):
    original_conf = spark.conf.getAll
    first_context = sized_tasks(spark, 2000 * DEFAULT_TASK_ROWS)
    first_context.__enter__()
    with sized_tasks(spark, 1000 * DEFAULT_TASK_ROWS):
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "2000"
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "1000"
    assert spark.conf.getAll == original_conf
