"""Customer funnel, conversion, retention and identity reports from the app log and trade facts."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    to_local_date,
    day_text,
    window_start,
)
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.merging import union_by_name, aggregate_by_key
from tillhouse.operators.salting import salted_join
from tillhouse.operators.time_joins import join_asof_forward
from tillhouse.plans.dimensions.users import parse_user_inserts
from tillhouse.plans.facts.trade import SharedTradeFacts, TradeFacts
from tillhouse.session import materialize
from tillhouse.sources.app_log import parse_logins, parse_page_views, parse_records
from tillhouse.sources.inputs import CHANGE_TOPIC, LOG_TOPIC, Inputs
from tillhouse.sources.payloads import prefilter_payloads

FUNNEL_STEPS = ("home", "detail", "cart", "order", "paid")


def compute_funnel_depth(events: DataFrame, num_steps: int) -> DataFrame:
    """Count the funnel steps completed in order per ``user_id`` and ``day``, as ``reached``.

    Events need a 1-based ``step`` and a ``ts_ms``. Each ten-minute window is pre-aggregated into a transition
    table from starting depth to ending depth, which caps each user's day at 144 small rows.
    """
    # Pack the timestamp and step into one integer, which is cheap to collect and sort.
    events_expr = f"sort_array(collect_set(ts_ms * {num_steps} + step - 1)) AS taken"
    windows = aggregate_by_key(
        events,
        ["user_id", f"{window_start('ts_ms', 10 * MINUTE_MS)} AS period_ms"],
        events_expr,
    )
    transitions_expr = f"""transform(sequence(0, {num_steps}), start ->
        aggregate(taken, start, (reached, event) -> reached + int(event % {num_steps} = reached))) AS leads_to"""
    return aggregate_by_key(
        windows.selectExpr("user_id", "period_ms", transitions_expr),
        ["user_id", f"{to_local_date('period_ms')} AS day"],
        """aggregate(sort_array(collect_list(struct(period_ms, leads_to))), 0,
            (reached, period) -> period.leads_to[reached]) AS reached""",
    )


def purchase_funnel(
    spark: SparkSession, data_dir: str, facts: TradeFacts | None = None
) -> DataFrame:
    """Count daily users reaching each funnel step: home page, product detail, cart, order and payment."""
    facts = facts or SharedTradeFacts(Inputs(spark, data_dir))
    messages = prefilter_payloads(
        facts.inputs.topic(LOG_TOPIC), ["home", "good_detail"]
    )
    views = parse_page_views(messages, common=["uid"], page=["page_id"]).selectExpr(
        "uid AS user_id",
        "ts AS ts_ms",
        "CASE page_id WHEN 'home' THEN 1 WHEN 'good_detail' THEN 2 END AS step",
    )
    trade_steps = enumerate(
        [facts.cart_additions(), facts.order_lines(), facts.paid_lines()], start=3
    )
    events = union_by_name(
        views,
        *(
            df.selectExpr("user_id", "ts_ms", f"{step} AS step")
            for step, df in trade_steps
        ),
    )
    user_depths = compute_funnel_depth(
        events.filter("user_id <> '' AND step IS NOT NULL"), len(FUNNEL_STEPS)
    )
    count_exprs = [
        f"count_if(reached >= {step}) AS {name}_ct"
        for step, name in enumerate(FUNNEL_STEPS, start=1)
    ]
    return aggregate_by_key(
        user_depths, [f"{day_text('day')} AS cur_date"], *count_exprs
    ).filter("home_ct > 0")


def cart_to_order_conversion(
    spark: SparkSession, data_dir: str, facts: TradeFacts | None = None
) -> DataFrame:
    """Match each cart addition to the next order within a day; unmatched additions count as abandoned."""
    facts = facts or SharedTradeFacts(Inputs(spark, data_dir))
    columns = ["msg_id", "user_id", "sku_id", "ts_ms"]
    additions = facts.cart_additions().select(columns)
    lines = facts.order_lines().select(*columns, "id", "order_id")
    joined = join_asof_forward(
        additions, lines, ["user_id", "sku_id"], "line", DAY_MS, ties="id"
    )
    return joined.selectExpr(*columns, "line.order_id", "line.ts_ms - ts_ms AS wait_ms")


def registration_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N login retention for each daily registration cohort, starting at day 0."""
    inputs = Inputs(spark, data_dir)
    inserts = parse_user_inserts(inputs.topic(CHANGE_TOPIC))
    users = materialize(
        aggregate_by_key(
            inserts, ["user_id AS uid"], f"{to_local_date('min(ts_ms)')} AS cohort"
        )
    )
    login_days = parse_logins(inputs.topic(LOG_TOPIC)).select("uid", "day").distinct()
    active_counts = aggregate_by_key(
        login_days.join(users, "uid").filter("day >= cohort"),
        ["cohort", "datediff(day, cohort) AS day_no"],
        "count(*) AS active_ct",
    )
    return active_counts.join(
        aggregate_by_key(users, ["cohort"], "count(*) AS cohort_ct"), "cohort"
    ).selectExpr(
        f"{day_text('cohort')} AS cohort_date",
        "day_no",
        "cohort_ct",
        "active_ct",
        "active_ct / cohort_ct AS retention",
    )


def device_user_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices and users into connected components, each identified by its smallest device ID."""
    records = parse_records(Inputs(spark, data_dir).topic(LOG_TOPIC), common=["uid"])
    # Prefixes prevent collisions between device and user IDs. A device without a user gets a self-loop.
    edges = records.selectExpr(
        "'d' || mid AS a", "if(uid <> '', 'u' || uid, 'd' || mid) AS b"
    ).distinct()
    nodes = connected_components(edges).selectExpr(
        "component",
        "if(startswith(node, 'd'), 'device', 'user') AS kind",
        "substr(node, 2) AS node_id",
    )
    components = aggregate_by_key(
        nodes,
        ["component"],
        "min(node_id) FILTER (WHERE kind = 'device') AS group_id",
        "count_if(kind = 'device') AS device_ct",
        "count_if(kind = 'user') AS user_ct",
    )
    return salted_join(nodes, components, ["component"], "node_id").drop("component")
