"""Tests for fraud review, reference repair and customer erasure. All data is synthetic."""

from quireflow.plans.customers.erasure import deleted_customer_erasure
from quireflow.plans.orders.fraud import big_purchase_fraud_review
from quireflow.sources.shop import Shop
from tests.compare import to_multiset
from tests.shops import append_input_files, interaction, log_record, payment, purchase

DAY = 86_400_000


def test_fraud_review_uses_point_in_time_data_for_each_alert(spark, tmp_path):
    regular, unknown, unpaid, relocated, no_views, outlier, amended = range(7)
    now, customer_ids = 3 * DAY, range(7)
    # Every customer except `amended` has a prior order, and each has an alert at offset 100 + id.
    amounts = {
        customer: 100 if customer == outlier else 20_000 for customer in range(amended)
    }
    prior_orders = [
        purchase(0, c, f"old{c}", amount, customer_id=c)
        for c, amount in amounts.items()
    ]
    original_order = purchase(0, 50, f"big{amended}", 100, customer_id=amended)
    alerts = [
        purchase(now, 100 + c, f"big{c}", 90_000, customer_id=c) for c in customer_ids
    ]
    city_changes = [
        (relocated, now - DAY),
        (amended, now - 1000),
        (regular, now + 1),
        (no_views, now - DAY - 1),
    ]
    data_dir = append_input_files(
        tmp_path,
        crm_customers=[
            {"customer_id": c, "email": f"{c}@x.test"}
            for c in customer_ids
            if c != unknown
        ],
        customer_changes=[
            log_record(
                ms, c, customer_id=c, after_row={"email": f"{c}@x.test", "city": "New"}
            )
            for c, ms in city_changes
        ],
        purchases=[*prior_orders, original_order, *alerts],
        payments=[
            payment(now + 1 if c == unpaid else now - 1, c, f"old{c}") for c in amounts
        ],
        interactions=[
            interaction(
                now - DAY - (c == no_views), c, "view", customer_email=f"{c}@x.test"
            )
            for c in customer_ids
        ],
    )
    result = big_purchase_fraud_review(spark, data_dir).collect()
    assert sorted(
        (row.log_offset - 100, row.decision, *row.reasons) for row in result
    ) == [
        (regular, "release"),
        (unknown, "hold", "unknown_customer", "no_browsing"),
        (unpaid, "release", "leaves_orders_unpaid"),
        (relocated, "release", "contact_just_changed"),
        (no_views, "release", "no_browsing"),
        (outlier, "release", "unusually_large"),
        (
            amended,
            "hold",
            "contact_just_changed",
            "raised_since_placing",
            "first_order",
        ),
    ]


def test_erasure_removes_historical_emails_not_shared_with_other_customers(
    spark, tmp_path
):
    def make_change(
        offset: int, customer_id: int, before: str | None, after: str | None
    ) -> dict:
        images = {
            "before_row": before and {"email": before},
            "after_row": after and {"email": after},
        }
        return log_record(offset, offset, customer_id=customer_id, **images)

    cases = {
        " FIRST@x.test": True,
        "missed@x.test": True,
        "shared@x.test": False,
        " ": False,
    }
    cases |= {"back@x.test": False, None: False}
    emails = {1: "first@x.test", 2: "Shared@x.test", 3: "back@x.test"}
    data_dir = append_input_files(
        tmp_path / "shop",
        crm_customers=[
            {"customer_id": key, "email": email} for key, email in emails.items()
        ],
        customer_changes=[
            make_change(0, 1, "missed@x.test", "shared@x.test"),
            make_change(1, 1, " ", None),
            make_change(2, 3, "back@x.test", None),
            make_change(3, 3, None, "returned@x.test"),
        ],
        interactions=[
            interaction(0, n, "view", customer_email=e) for n, e in enumerate(cases)
        ],
    )
    first_run = deleted_customer_erasure(spark, data_dir, f"{tmp_path}/home")
    second_run = deleted_customer_erasure(spark, data_dir, f"{tmp_path}/home")
    expected = [
        (n, None if erased else e, erased)
        for n, (e, erased) in enumerate(cases.items())
    ]
    assert (
        sorted(first_run.select("log_offset", "customer_email", "erased").collect())
        == expected
    )
    assert to_multiset(second_run) == to_multiset(first_run)

    (cleaned_dir,) = (tmp_path / "home").iterdir()
    cleaned = Shop(spark, str(cleaned_dir))
    assert sorted(cleaned.read("crm_customers").select("customer_id").collect()) == [
        (2,),
        (3,),
    ]
    null_image_flags = cleaned.read("customer_changes").selectExpr(
        "customer_id", "nvl(before_row, after_row) IS NULL"
    )
    assert to_multiset(null_image_flags) == {(1, True): 2, (3, False): 2}
    rerun_on_cleaned = deleted_customer_erasure(spark, str(cleaned_dir))
    assert to_multiset(rerun_on_cleaned.drop("erased")) == to_multiset(
        first_run.drop("erased")
    )
