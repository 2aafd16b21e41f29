from unittest.mock import Mock

import pytest

from cardmill.errors import CardmillError
from cardmill.running import RetryPolicy, run_concurrently


def test_retry_returns_first_successful_result():
    assert (
        RetryPolicy(attempts=3).run(Mock(side_effect=[OSError, OSError, "done"]))
        == "done"
    )


@pytest.mark.parametrize(("error", "calls"), [(OSError, 3), (CardmillError, 1)])
def test_retry_fails_fast_only_on_non_retryable_error(error, calls):
    action = Mock(side_effect=error)
    with pytest.raises(error):
        RetryPolicy(attempts=3).run(action)
    assert action.call_count == calls


def test_concurrent_actions_preserve_result_order_and_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: 1, lambda: sc.getLocalProperty("spark.jobGroup.id")
        ) == [1, "nightly"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_failed_action_does_not_cancel_other_actions(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, *[lambda: completed.append(True)] * 20)
    assert len(completed) == 20
