"""Session navigation: page transitions and the search-to-payment funnel.

Page views are deduplicated on session, second and page, so resent rows count once. Views are
ordered by time, then page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lag, try_divide

from footfall.functions.clock import HOUR, seconds_between, window_index
from footfall.functions.literals import create_literal_df
from footfall.operators.absorption import compute_absorption_probabilities
from footfall.operators.actions import (
    IS_CATEGORY_CLICK,
    IS_ORDER,
    IS_PAYMENT,
    IS_SEARCH,
)
from footfall.operators.joins import join_lookup
from footfall.operators.sequences import with_previous
from footfall.operators.walks import page_rank
from footfall.runtime import materialize
from footfall.sources.tasks import Task

FUNNEL_STAGES = {
    "searched": IS_SEARCH,
    "clicked": IS_CATEGORY_CLICK,
    "ordered": IS_ORDER,
    "paid": IS_PAYMENT,
}


def build_page_views(actions: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Return each session's page views with the ``previous_page`` and its ``previous_time``."""
    page_actions = actions.filter("page_id IS NOT NULL")
    views = with_previous(
        page_actions, [*partition_by, "session_id"], "action_time", "page_id"
    )
    return views.withColumnRenamed("previous_item", "previous_page")


def transitions(actions: DataFrame) -> DataFrame:
    """Count transitions per page pair, with session count, mean dwell time and outgoing share."""
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_page"))
    return (
        build_page_views(actions)
        .filter("previous_page IS NOT NULL")
        .groupBy(expr("previous_page AS from_page"), expr("page_id AS to_page"))
        .agg(
            expr("count(*) AS transitions"),
            expr("count(DISTINCT session_id) AS sessions"),
            avg(seconds_between("previous_time", "action_time")).alias("mean_seconds"),
        )
        .withColumn("share", col("transitions") / outgoing_total)
    )


def compute_flow_conversion(
    audience_actions: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Compute the hits and step-to-step conversion rate for each step of the tasks' page flows.

    The first step counts every view of its page. Later steps count only the views that directly
    follow the previous step's page.
    """
    steps = create_literal_df(
        audience_actions.sparkSession,
        {
            "task_id": "bigint",
            "step": "int",
            "page_id": "bigint",
            "step_from": "bigint",
        },
        [
            (task.task_id, step, page, previous)
            for task in tasks
            for step, (page, previous) in enumerate(
                zip(task.page_flow, [None, *task.page_flow]), 1
            )
        ],
    )
    transition_counts = (
        build_page_views(audience_actions, ["task_id"])
        .groupBy("task_id", "previous_page", "page_id")
        .agg(expr("count(*) AS views"))
    )
    hits = "coalesce(sum(views) FILTER (WHERE step = 1 OR previous_page = step_from), 0) AS hits"
    previous_hits = lag("hits").over(Window.partitionBy("task_id").orderBy("step"))
    return (
        steps.join(transition_counts, ["task_id", "page_id"], "left")
        .groupBy("task_id", "step", "page_id")
        .agg(expr(hits))
        .withColumn("rate", try_divide("hits", previous_hits))
    )


def compute_funnel(actions: DataFrame) -> DataFrame:
    """Count each day's sessions that search, then click, then order, then pay.

    Each hour of a session is reduced to a small state transition table, mapping the number of stages
    reached before the hour to the number reached after it. Composing these tables gives the final
    stage in one scan, without collecting all of a session's actions in one task.
    """
    num_stages = len(FUNNEL_STAGES)
    # Encode the second of the hour and the stage as one integer, so events sort by time, then stage.
    second = f"int(pmod(unix_seconds(action_time), {HOUR}))"
    encoded_events = ", ".join(
        f"collect_set(IF({is_stage}, {second} * {num_stages} + {stage}, NULL))"
        for stage, is_stage in enumerate(FUNNEL_STAGES.values())
    )
    stage_transitions = f"""
        transform(sequence(0, {num_stages}), before -> aggregate(
            marks, before, (reached, mark) -> IF(mark % {num_stages} = reached, reached + 1, reached)
        ))"""
    final_stage = """
        aggregate(sort_array(collect_list(struct(hour, reached_after))), 0,
                  (reached, next) -> next.reached_after[reached])"""
    return (
        actions.groupBy("session_id", window_index("action_time", HOUR).alias("hour"))
        .agg(
            expr("min(action_time) AS start"),
            expr(f"sort_array(concat({encoded_events})) AS marks"),
        )
        .withColumn("reached_after", expr(stage_transitions))
        .groupBy("session_id")
        .agg(
            expr("to_date(min(start)) AS start_date"), expr(f"{final_stage} AS reached")
        )
        .groupBy("start_date")
        .agg(
            expr("count(*) AS sessions"),
            *[
                expr(f"count_if(reached > {n}) AS {name}")
                for n, name in enumerate(FUNNEL_STAGES)
            ],
        )
    )


def compute_payment_probabilities(actions: DataFrame) -> DataFrame:
    """Compute, per page, the probability that a random walk over observed transitions ends in payment.

    Only views before a session's first payment count. The last such view transitions to payment or
    exit, and every other view to the next page.
    """
    first_payments = materialize(
        actions.filter(IS_PAYMENT)
        .groupBy("session_id")
        .agg(expr("min(action_time) AS paid_at"))
    )
    page_actions = actions.filter("page_id IS NOT NULL")
    before_payment = (
        join_lookup(page_actions, first_payments, ["session_id"], "left")
        .filter("paid_at IS NULL OR action_time < paid_at")
        .select("session_id", "action_time", "page_id")
    )
    # Represent the payment as the session's terminal step, with a null page id.
    paths = before_payment.union(
        first_payments.selectExpr("session_id", "paid_at", "NULL")
    )
    transition_counts = materialize(
        with_previous(paths, ["session_id"], "action_time", "page_id")
        .groupBy(expr("previous_item AS source"), expr("page_id AS target"))
        .agg(expr("count(*) AS moves"))
    )
    views = (
        transition_counts.filter("target IS NOT NULL")
        .groupBy(expr("target AS source"))
        .agg(expr("sum(moves) AS views"))
    )
    transition_probs = transition_counts.join(views, "source").selectExpr(
        "source", "target", "moves / views AS share"
    )
    return views.join(
        compute_absorption_probabilities(transition_probs), "source", "left"
    ).selectExpr("source AS page_id", "views", "coalesce(chance, 0) AS pay_chance")


def build_product_transitions(actions: DataFrame) -> DataFrame:
    """Return each session's clicked products as ``target``, with the previous one as ``source``."""
    clicks = actions.filter("click_product_id IS NOT NULL")
    return with_previous(
        clicks, ["session_id"], "action_time", "click_product_id"
    ).selectExpr("session_id", "previous_item AS source", "click_product_id AS target")


def compute_product_page_rank(actions: DataFrame) -> DataFrame:
    """Compute the PageRank of every clicked product over the product transition graph."""
    edges = materialize(
        build_product_transitions(actions)
        .groupBy(expr("nullif(source, target) AS source"), "target")
        .agg(expr("count_if(source <> target) AS weight"))
    )
    products = materialize(
        edges.groupBy(expr("target AS node")).agg(expr("sum(weight) AS in_weight"))
    )
    scores = page_rank(products.select("node"), edges.filter("weight > 0"))
    return scores.join(products, "node").withColumnRenamed("node", "product_id")
