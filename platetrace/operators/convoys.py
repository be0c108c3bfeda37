"""Detect convoys: groups of vehicles that stay together from device to device.

A *stage* is one road link driven by a group in which every vehicle departs and arrives close to
another member. A stage *continues* into a later stage that its members drive next, and a convoy is
a connected component of such stages. Groups are found by sessionizing sorted legs, and
continuations from each plate's consecutive stages, so vehicles are never compared pairwise. Stages
use numeric surrogate keys during shuffles and get their longer string ids at the end.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platetrace.functions.clock import seconds_between
from platetrace.graphs.components import connected_components
from platetrace.operators.tracks import LINK_KEY
from platetrace.scale.hot_keys import hot_key_predicate
from platetrace.scale.scratch import materialize
from platetrace.scale.timeline import Timeline

_DEPARTURE_ORDER = ["from_time", "to_time", "plate"]
_ARRIVAL_ORDER = ["to_time", "from_time", "plate"]
_DEPARTURE_KEY = [*LINK_KEY, "departure_no"]
_STAGE_KEY = [*_DEPARTURE_KEY, "arrival_no"]


@dataclass(frozen=True)
class ConvoyRule:
    """Thresholds for convoy detection.

    Attributes:
        min_vehicles: the minimum number of vehicles in a stage.
        headway_s: the maximum gap between consecutive vehicles in a stage. The default tolerates
            one member that a camera failed to read.
        max_pause_s: the maximum time between a stage and its continuation. It lets a convoy
            continue past devices at which too few members were read.
        min_carried: the minimum number of members a stage must share with its continuation.
    """

    min_vehicles: int = 3
    headway_s: int = 60
    max_pause_s: int = 900
    min_carried: int = 2


def detect_convoys(legs: DataFrame, rule: ConvoyRule = ConvoyRule()) -> DataFrame:
    """Return one row per convoy, stage and member, for convoys with at least two stages.

    ``begins`` is ``formed``, ``continued`` or ``merged`` and ``ends`` is ``ended``, ``continues``
    or ``splits``, depending on the number of predecessor and successor stages. ``joins`` and
    ``leaves`` flag the first and last stage of a member's continuous run in the convoy.
    """
    members = materialize(_assign_stage_members(legs, rule), "stage-members")
    transitions = materialize(_find_stage_transitions(members, rule), "convoy-moves")
    continuations = materialize(
        transitions.groupBy("prev_stage", "stage")
        .agg(F.count("*").alias("carried"))
        .filter(F.col("carried") >= rule.min_carried),
        "continuations",
    )
    convoys = materialize(_group_stages_into_convoys(continuations, rule), "convoys")
    convoy_transitions = transitions.join(convoys, "stage").join(
        convoys.withColumnRenamed("stage", "prev_stage"), ["prev_stage", "convoy"]
    )
    endpoints = (
        F.struct(F.col(stage_col).alias("stage"), F.lit(is_entry).alias("came"))
        for stage_col, is_entry in (("stage", True), ("prev_stage", False))
    )
    transition_markers = convoy_transitions.select(
        "plate", F.inline(F.array(*endpoints))
    )
    member_window = Window.partitionBy("stage", "plate")
    is_entry = F.col("came")

    def label_by_count(name: str, if_none: str, if_one: str, if_many: str) -> Column:
        return (
            F.when(F.isnull(name), if_none)
            .when(F.col(name) == 1, if_one)
            .otherwise(if_many)
        )

    return (
        members.unionByName(transition_markers, allowMissingColumns=True)
        .join(
            materialize(_annotate_stages(convoys, members, continuations), "stages"),
            "stage",
        )
        .withColumn("entries", F.count_if(is_entry).over(member_window))
        .withColumn("exits", F.count_if(~is_entry).over(member_window))
        .filter(F.isnull("came"))
        .select(
            "convoy_id",
            _stage_id().alias("stage_id"),
            *LINK_KEY,
            "vehicles",
            label_by_count("before", "formed", "continued", "merged").alias("begins"),
            label_by_count("after", "ended", "continues", "splits").alias("ends"),
            "plate",
            "from_time",
            "to_time",
            (F.col("entries") == 0).alias("joins"),
            (F.col("exits") == 0).alias("leaves"),
        )
    )


def _stage_id() -> Column:
    """Build a stage id that sorts by time, so a convoy takes the id of its first stage."""
    return F.concat_ws(
        "/", F.date_format("start", "yyyyMMdd'T'HHmmss"), *LINK_KEY, "arrival_no"
    )


def _annotate_stages(
    convoys: DataFrame, members: DataFrame, continuations: DataFrame
) -> DataFrame:
    """Return each stage's ``convoy_id``, in-degree (``before``) and out-degree (``after``)."""

    def count_edges(key_col: str, alias: str) -> DataFrame:
        return continuations.groupBy(F.col(key_col).alias("stage")).agg(
            F.count("*").alias(alias)
        )

    stages = members.filter(F.col("member") == F.col("stage")).join(convoys, "stage")
    convoy_ids = stages.groupBy("convoy").agg(F.min(_stage_id()).alias("convoy_id"))
    return (
        convoys.join(count_edges("stage", "before"), "stage", "left")
        .join(count_edges("prev_stage", "after"), "stage", "left")
        .join(convoy_ids, "convoy")
        .drop("convoy")
    )


def _group_stages_into_convoys(continuations: DataFrame, rule: ConvoyRule) -> DataFrame:
    """Return ``stage, convoy`` for the connected components that qualify as convoys.

    A component needs at least one continuation shared by ``min_vehicles`` or more members.
    Otherwise, queues in dense traffic would be reported as convoys with ever-changing members.
    """
    edges = continuations.select("prev_stage", "stage").toDF("a", "b")
    components = connected_components(edges).toDF("stage", "convoy")
    confirmed = continuations.filter(F.col("carried") >= rule.min_vehicles).join(
        components, "stage"
    )
    return components.join(confirmed.select("convoy").distinct(), "convoy")


def _assign_stage_members(legs: DataFrame, rule: ConvoyRule) -> DataFrame:
    """Sessionize each link's legs by departure time, then each session by arrival time.

    Non-skewed links need only one shuffle. Only hot links are split into slices at each step.
    """
    legs = materialize(
        legs.select(*LINK_KEY, *_DEPARTURE_ORDER).dropna(subset=list(LINK_KEY)), "legs"
    )
    is_hot = hot_key_predicate(legs, LINK_KEY)
    aggs = {
        "stage": F.min("member"),
        "vehicles": F.count("plate"),
        "start": F.min("from_time"),
    }

    cold_legs = legs if is_hot is None else legs.filter(~is_hot)
    departures = _sessionize_legs(
        cold_legs, Timeline(LINK_KEY, _DEPARTURE_ORDER), "departure_no", rule
    )
    members = _members(
        departures, Timeline(_DEPARTURE_KEY, _ARRIVAL_ORDER), rule
    ).withColumns(
        {name: agg.over(Window.partitionBy(*_STAGE_KEY)) for name, agg in aggs.items()}
    )
    if is_hot is not None:
        hot_legs = _sessionize_legs(
            legs.filter(is_hot),
            Timeline(LINK_KEY, _DEPARTURE_ORDER, is_hot),
            "departure_no",
            rule,
        )
        hot_legs = materialize(hot_legs, "departures")
        hot_members = _members(
            hot_legs, Timeline.of(hot_legs, _DEPARTURE_KEY, _ARRIVAL_ORDER), rule
        )
        # Use negative member ids to avoid collisions with those of the non-skewed links.
        hot_members = materialize(
            hot_members.withColumn("member", -1 - F.col("member")), "arrivals"
        )
        stages = hot_members.groupBy(*_STAGE_KEY).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        members = members.unionByName(hot_members.join(stages, _STAGE_KEY))
    return members.filter(F.col("vehicles") >= rule.min_vehicles).drop("departure_no")


def _members(departures: DataFrame, timeline: Timeline, rule: ConvoyRule) -> DataFrame:
    """Return one row per arrival session and plate, with a unique ``member`` id."""
    return (
        _sessionize_legs(departures, timeline, "arrival_no", rule)
        .groupBy(*_STAGE_KEY, "plate")
        .agg(F.min("from_time").alias("from_time"), F.max("to_time").alias("to_time"))
        .withColumn("member", F.monotonically_increasing_id())
    )


def _sessionize_legs(
    legs: DataFrame, timeline: Timeline, id_col: str, rule: ConvoyRule
) -> DataFrame:
    """Assign session numbers to legs, starting a new session at gaps over ``rule.headway_s``."""
    sessions = timeline.with_run_number(
        timeline.distinct_with_previous(legs), id_col, rule.headway_s
    )
    return sessions.select(*timeline.keys, *timeline.order, id_col)


def _find_stage_transitions(members: DataFrame, rule: ConvoyRule) -> DataFrame:
    """Return ``plate, prev_stage, stage`` for consecutive stages at most ``max_pause_s`` apart."""
    timeline = Timeline.of(members, ["plate"], ["from_time", "to_time", "stage"])
    return (
        timeline.distinct_with_previous(members)
        .filter(seconds_between("prev_to_time", "from_time") <= rule.max_pause_s)
        .select("plate", "prev_stage", "stage")
    )
