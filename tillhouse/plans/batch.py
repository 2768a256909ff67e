"""Registry of batch reports by name. Each takes ``(spark, data_dir)`` and optional parameters."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.plans.audits import change_health, fact_losses, key_load, log_health
from tillhouse.plans.comments import moderation, rating_model, texts
from tillhouse.plans.dimensions import codes, rules, skus, users
from tillhouse.plans.facts import as_of, named_lines
from tillhouse.plans.ingest import archives, mirror, normalizing
from tillhouse.plans.reports import (
    attribution,
    customers,
    estimates,
    local_days,
    profiles,
    recommendations,
    sales,
    visits,
)
from tillhouse.plans.search import keywords, segmentation

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        archives.day_range_backfill,
        mirror.table_count_and_preview,
        normalizing.event_time_normalize,
        normalizing.order_line_row_keys,
        normalizing.hex_payload_decode,
        rules.routing_rules_current,
        rules.dimension_table_lifecycle,
        skus.sku_dimension_flatten,
        codes.dictionary_catalog_table,
        codes.dictionary_ancestors,
        users.user_dimension_history,
        as_of.payment_type_as_of,
        as_of.order_line_price_as_of,
        as_of.order_line_buyer_as_of,
        named_lines.order_line_wide_synced,
        texts.word_list_load,
        texts.banned_word_hits,
        texts.comment_word_membership,
        texts.comment_text_check,
        texts.comment_word_injection,
        moderation.user_blacklist,
        rating_model.comment_rating_model,
        keywords.search_keyword_split,
        segmentation.search_ambiguity_segmentation,
        segmentation.search_box_segmentation,
        local_days.warehouse_time_zone_run,
        sales.daily_trade_summary,
        sales.category_sales_rollup,
        sales.top_skus_per_category,
        sales.province_daily_ranking,
        sales.trademark_scorecard,
        sales.promotion_subsidy,
        visits.visit_sessions,
        visits.channel_traffic_daily,
        visits.page_transitions,
        visits.display_click_through,
        customers.purchase_funnel,
        customers.cart_to_order_conversion,
        customers.registration_retention,
        customers.device_user_identity,
        attribution.order_traffic_attribution,
        profiles.user_profile_wide,
        recommendations.sku_recommendations,
        estimates.visitor_counts_approx,
        estimates.dwell_percentiles_approx,
        log_health.log_quality_daily,
        log_health.late_record_audit,
        log_health.app_health_daily,
        change_health.change_chain_audit,
        change_health.change_field_profile,
        change_health.order_amount_reconciliation,
        fact_losses.lookup_miss_audit,
        fact_losses.unpaired_order_lines,
        key_load.device_hash_buckets,
        key_load.hot_keys_approx,
    )
}
