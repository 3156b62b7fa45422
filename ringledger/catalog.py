"""Registry of jobs that require only a SparkSession and a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ringledger.plans.audits import (
    accuracy,
    completeness,
    reconciliation,
    source_quality,
)
from ringledger.plans.exports import supplements
from ringledger.plans.ingest import corrections, deduplicate, feed
from ringledger.plans.models import (
    agent_outliers,
    forecast,
    handle_time,
    outcomes,
    redial,
    segments,
)
from ringledger.plans.reports import agents, contacts, merchants, timeline, traffic
from ringledger.plans.sketches import distributions, membership, reach
from ringledger.streaming import activity, latest, recordings

Job = Callable[..., DataFrame]


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


REPORTS = _index_by_name(
    supplements.one_row_per_recording_manifest,
    deduplicate.deduplicated_calls,
    feed.text_duration_formats,
    feed.manifest_restatement,
    corrections.call_correction_history,
    reconciliation.delivery_reconciliation,
    timeline.call_leg_timeline,
    completeness.manifest_exclusion_funnel,
    completeness.orphan_recordings,
    completeness.recording_coverage,
    completeness.recorder_outages,
    completeness.recording_lag_distribution,
    accuracy.history_fanout_audit,
    accuracy.merchant_conflicts,
    accuracy.ticket_id_provenance,
    accuracy.file_name_collisions,
    accuracy.ambiguous_crm_tickets,
    source_quality.dimension_integrity,
    source_quality.source_column_profile,
    source_quality.phone_format_mismatches,
    agents.agent_daily_scorecard,
    agents.agent_occupancy,
    agents.review_sample,
    contacts.caller_language_profile,
    contacts.repeat_call_rate,
    contacts.missed_call_callbacks,
    contacts.dial_attempts_to_success,
    contacts.contact_frequency_breaches,
    merchants.merchant_contact_summary,
    merchants.merchant_phone_clusters,
    traffic.campaign_disposition_mix,
    traffic.call_volume_rollup,
    traffic.peak_concurrent_calls,
    traffic.transfer_flows,
    traffic.campaign_volume_anomalies,
    distributions.approx_duration_percentiles,
    distributions.approx_heavy_phones,
    membership.approx_history_membership,
    reach.approx_rolling_reach,
    reach.approx_campaign_overlap,
    agent_outliers.unusual_agent_days,
    forecast.hourly_volume_forecast,
    handle_time.adjusted_agent_handle_time,
    handle_time.call_duration_model,
    outcomes.outbound_success_model,
    outcomes.missing_disposition_model,
    redial.eventual_success_by_disposition,
    segments.caller_segments,
)

# Streaming jobs also take a directory for their checkpoint and output tables.
STREAMS = _index_by_name(
    recordings.stream_same_day_manifest,
    recordings.stream_unrecorded_call_alerts,
    latest.stream_merchant_assignment,
    latest.stream_call_feed_latest,
    activity.stream_campaign_traffic,
    activity.stream_contact_sessions,
)
