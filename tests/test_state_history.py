import pytest

from retailvault.plans.state_history import CUSTOMER_STATE_HISTORY_SQL, customer_state_history
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_two_batch_load_equals_one_pass(spark, request, which):
    data_dir = request.getfixturevalue(which)
    out = customer_state_history(spark, data_dir)
    assert_same_rows(out, data_dir, CUSTOMER_STATE_HISTORY_SQL)
    open_rows = out.filter("valid_to = timestamp_ntz'9999-12-31 23:59:59'").groupBy("user_id").count()
    assert open_rows.filter("count > 1").count() == 0
