"""Questions about customers: how they buy, what they try to pay and whether they stay.

An order belongs to every customer among its rows. Payments and order rows are
summed for each order before they meet its customers, so neither an order with
very many attempts nor a customer with very many orders fills one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderpay.functions.columns import declined, month_start, order_total
from orderpay.operators.filters import with_id
from orderpay.operators.following import next_later
from orderpay.operators.joins import order_attributes, order_ids
from orderpay.operators.ranking import rank_score
from orderpay.operators.running import HOUR, totals_before
from orderpay.operators.skew import salted_join
from orderpay.plans.jobs import order_ledger
from orderpay.sinks import write_table
from orderpay.storage import written_once


def order_owners(orders: DataFrame) -> DataFrame:
    """Distinct pairs of an order and a customer among its rows."""
    return order_attributes(orders.where("id_cliente IS NOT NULL"), "id_cliente")


def payment_velocity(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """For every payment attempt, what its customer tried to pay in the hour and the day before, on all orders.

    An attempt counts from just after its time until the span has passed, that
    moment included; an order counts once, however often it is tried. So each
    attempt adds to running totals when it happens and is taken off them
    later, and no attempt is ever paired with another. Repeated rows count
    once; attempts without an order, a time or a customer are left out.
    """
    each = with_id(payments).where("data_processamento IS NOT NULL").distinct()
    each = written_once(each.select("id_pedido", "data_processamento", "valor_pagamento", "status"), "velocity-attempts")
    moments = each.groupBy("id_pedido", "data_processamento").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(declined()).alias("declined"),
        F.coalesce(F.sum("valor_pagamento"), F.lit(0)).cast("decimal(38,2)").alias("amount"),
    )
    spans = next_later(moments, F.lit(True), "id_pedido", "data_processamento", "data_processamento", keep=["attempts", "declined", "amount"])
    spans = spans.select("id_pedido", F.unix_micros("data_processamento").alias("at"), "attempts", "declined", "amount", F.unix_micros("next_time").alias("again"))
    owned = salted_join(order_owners(orders), written_once(spans, "velocity-spans"), "id_pedido")
    owned = written_once(owned.select("id_pedido", "id_cliente", "at", "attempts", "declined", "amount", "again"), "velocity-owned")

    counts = ["attempts_1h", "attempts_24h", "declined_24h", "orders_24h", "amount_24h"]

    def change(at, hour=F.lit(0), day=F.lit(0), refused=F.lit(0), order=F.lit(0), amount=F.lit(0), asked=False):
        values = [hour, day, refused, order, amount]
        types = ["bigint"] * 4 + ["decimal(38,2)"]
        return F.struct(at.alias("at"), F.lit(asked).alias("asked"), *(v.cast(t).alias(c) for v, t, c in zip(values, types, counts, strict=True)))

    at, n, refused, amount, again = (F.col(c) for c in ("at", "attempts", "declined", "amount", "again"))
    # A moment's share ends just after its span, since totals are those strictly before a time. Its order ends with
    # it, or when it is tried again before; without that, the last change has no time and is left out. Totals are
    # asked for at the times of attempts, the next one of the order included.
    tried_again = F.coalesce(again < at + 24 * HOUR, F.lit(False))
    changes = owned.select("id_cliente", F.inline(F.array(
        change(at, n, n, refused, F.lit(1), amount, asked=True),
        change(at + HOUR, hour=-n),
        change(at + 24 * HOUR, day=-n, refused=-refused, order=F.when(tried_again, 0).otherwise(-1), amount=-amount),
        change(F.when(tried_again, again), order=F.lit(-1), asked=True),
    )))
    totals = totals_before(changes, "id_cliente", "at", counts, keep=["asked"]).where("asked")
    before = owned.select("id_pedido", "id_cliente", "at").join(totals, ["id_cliente", "at"]).withColumn("data_processamento", F.timestamp_micros("at"))
    return each.drop("status").join(before, ["id_pedido", "data_processamento"]).select(
        "id_pedido", "id_cliente", "data_processamento", "valor_pagamento", *counts[:4], F.col("amount_24h").cast("decimal(38,2)").alias("amount_24h")
    )


def retention_by_first_outcome(orders: DataFrame, payments: DataFrame, tz: str = "UTC") -> DataFrame:
    """Customers active in each month after their first order, by its month and by how its payment ended.

    Outcomes are those of the order ledger; orders without a time are ignored.
    """
    ended = order_ledger(orders, payments).where("data_criacao IS NOT NULL").select("id_pedido", "data_criacao", "outcome")
    owned = order_owners(orders).join(ended, "id_pedido")
    first = owned.groupBy("id_cliente").agg(F.min(F.struct("data_criacao", "id_pedido", "outcome")).alias("first"))
    first = first.select("id_cliente", month_start("first.data_criacao", tz).alias("cohort"), F.col("first.outcome").alias("first_outcome"))
    months = owned.select("id_cliente", month_start("data_criacao", tz).alias("month")).distinct()
    after = F.months_between("month", "cohort").cast("int").alias("months_after")
    active = months.join(first, "id_cliente").groupBy("cohort", "first_outcome", after).agg(F.count(F.lit(1)).alias("active"))
    # Every customer is active in the month of their first order.
    everyone = F.max(F.when(F.col("months_after") == 0, F.col("active"))).over(Window.partitionBy("cohort", "first_outcome"))
    return active.select("cohort", "first_outcome", "months_after", everyone.alias("customers"), "active", (F.col("active") / everyone).alias("retention"))


def customer_rfm(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every paying customer's last order, paid orders and spend, each scored from 1 to 5 against all others.

    Rows of an order without price or quantity add nothing to the spend;
    repeated rows count once.
    """
    paid = with_id(orders).distinct().join(order_ids(payments.where("status")), "id_pedido", "left_semi")
    per_order = paid.groupBy("id_pedido").agg(F.max("data_criacao").alias("last_order"), F.sum(order_total()).alias("spend"))
    customers = written_once(order_owners(orders).join(per_order, "id_pedido").groupBy("id_cliente").agg(
        F.max("last_order").alias("last_order"), F.count(F.lit(1)).alias("orders"), F.sum("spend").cast("decimal(38,2)").alias("spend")
    ), "paying-customers")
    rated = {"recency": F.unix_micros("last_order"), "frequency": F.col("orders"), "monetary": F.col("spend")}
    return customers.withColumns({name: rank_score(customers, value) for name, value in rated.items()})


def products_bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance (``lift``).

    Product names lose surrounding spaces; nameless rows are ignored.
    """
    items = with_id(orders).select("id_pedido", F.trim("produto").alias("product")).where("product != ''").distinct()
    counts = items.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    first, second = (items.withColumnRenamed("product", f"product_{x}") for x in "ab")
    pairs = first.join(second, "id_pedido").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    for x in "ab":
        pairs = pairs.join(counts.select(F.col("product").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")), f"product_{x}")
    everything = items.agg(F.count_distinct("id_pedido").cast("double")).scalar()
    lift = F.col("orders_both") * everything / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def purge_inactive_customers(orders: DataFrame, payments: DataFrame, orders_output: str, payments_output: str, idle_days: int = 365) -> None:
    """Write both tables without the customers whose last order is over ``idle_days`` older than the latest of all.

    Their order rows go, and every order that belongs to none but them goes
    with its payments, whatever the case of its id and the spaces around it.
    Customers without any order time stay, as do payments without a known
    order. The tables read are left alone and the outputs must be other
    folders, so a stopped run loses nothing and can be started again.
    """
    key = F.lower(F.trim("id_pedido"))
    last = orders.where("id_cliente IS NOT NULL").groupBy("id_cliente").agg(F.max(F.unix_micros("data_criacao")).alias("last"))
    cutoff = orders.agg(F.max(F.unix_micros("data_criacao")) - idle_days * 24 * HOUR).scalar()
    gone = written_once(last.where(F.col("last") < cutoff).select("id_cliente"), "inactive-customers")

    owners = with_id(orders).where("id_cliente IS NOT NULL").select(key.alias("_key"), "id_cliente").distinct()
    owners = salted_join(gone.withColumn("_gone", F.lit(True)), owners, "id_cliente", how="large_left")
    erased = owners.groupBy("_key").agg(F.count_if(F.col("_gone").isNull()).alias("stay")).where("stay = 0").select("_key")
    erased = written_once(erased, "erased-orders")

    staying = salted_join(gone, orders, "id_cliente", how="large_anti").select(*orders.columns)
    for rows, output in ((staying, orders_output), (payments, payments_output)):
        write_table(salted_join(erased, rows.withColumn("_key", key), "_key", how="large_anti").select(*rows.columns), output)
