"""Request URLs for list pages and detail bodies, and the keyed merge helpers."""


def test_known_order_keys_limited_to_page_keys(spark):
    from ledgerloom.operators.sync import known_order_keys

    # Made-up orders: padded ids, a repeated key and NULL key parts.
    orders = spark.createDataFrame(
        [(" 10 ", "ST1"), ("10", "ST1 "), ("11", None), (None, "ST2"), ("12", "ST2"), ("13", "ST3")],
        "order_id string, store_id string")
    brought = spark.createDataFrame([("10", "ST1"), ("12", "ST2"), ("99", "ST9")], "order_id string, store_id string")
    full = {tuple(r) for r in known_order_keys(orders).collect()}
    limited = {tuple(r) for r in known_order_keys(orders, only=brought).collect()}
    assert full == {("10", "ST1"), ("12", "ST2"), ("13", "ST3")}
    assert limited == {("10", "ST1"), ("12", "ST2")}
