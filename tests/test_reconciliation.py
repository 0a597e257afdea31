import json

from panelspark.operators.joins import create_local_df
from panelspark.plans.reconciliation import reconcile
from panelspark.schema import FIELD_TYPES
from tests.awkward_data import NAN, fields
from tests.support import assert_rows_equal

STORED_SCHEMA = ", ".join(
    ["record_key bigint", *(f"{name} {dtype}" for name, dtype in FIELD_TYPES.items())]
)


def test_reconcile_assigns_each_status(spark):
    # The messages are synthetic, and the empty payloads are deliberately invalid.
    message_rows = [
        (12, 1, {}),
        (11, 1, fields(trust=None)),
        (10, 1, fields(trust=9.0)),
        (11, 1, fields(trust=None)),
        (
            20,
            2,
            fields(
                trust=None,
                continent="asia",
                **{"economy_t-1_x_health_t-1": 0.5000000000000001},
            ),
        ),
        (30, 3, fields()),
        (40, 4, {}),
    ]
    messages = create_local_df(
        spark,
        [(*row, json.dumps(payload)) for *row, payload in message_rows],
        "msg_offset bigint, record_key bigint, payload string",
    )
    stored_records = {
        1: fields(trust=NAN),
        2: fields(),
        4: fields(),
        5: dict.fromkeys(FIELD_TYPES),
    }
    stored = create_local_df(
        spark,
        [(key, *record.values()) for key, record in stored_records.items()],
        STORED_SCHEMA,
    )

    expected = [
        (1, "current", 3, 11, None),
        (2, "stale", 1, 20, "continent,economy_t1_x_health_t1,trust"),
        (3, "missing", 1, 30, None),
        (4, "rejected", 1, None, None),
        (5, "not_sent", 0, None, None),
    ]
    assert_rows_equal(reconcile(messages, stored), expected)
    assert reconcile(messages.limit(0), stored.limit(0)).isEmpty()
