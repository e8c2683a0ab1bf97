"""Registry of jobs that can be run by name. Each takes (spark, data_dir) and optional settings."""

from placemill.models import bills, classifiers, segments
from placemill.plans import (
    catalogue,
    competition,
    discovery,
    downloads,
    end_to_end,
    fetching,
    folders,
    handover,
    list_repair,
    listing,
    market,
    markup_reports,
    metadata,
    node_store,
    numbered_pages,
    page_fields,
    page_store,
    place_graph,
    places,
    probes,
    quality,
    refresh,
    searches,
    selector_search,
    timetables,
    url_lists,
)
from placemill.streaming import fetches, result_pages, saved_pages

_ALL_JOBS = (
    bills.bill_model,
    catalogue.build_catalogue,
    catalogue.build_contact_table,
    catalogue.reparse_extra_fields,
    catalogue.catalogue_csv_reload,
    classifiers.page_kind_model,
    classifiers.category_model,
    competition.nearby_competitors,
    discovery.pager_discovery,
    discovery.link_pattern_discovery,
    downloads.collect_and_download,
    downloads.download_pages,
    downloads.download_summary,
    end_to_end.crawl_to_catalogue,
    fetches.stream_page_store,
    fetches.stream_fetch_health,
    fetches.stream_fallback_match,
    fetches.stream_fetch_sessions,
    fetching.fetch_pages_live,
    fetching.fetch_failure_spells,
    fetching.approx_fetch_quantiles,
    fetching.retry_outcomes,
    fetching.closed_places,
    folders.page_folder_compact,
    folders.folder_reconcile,
    folders.duplicate_places,
    folders.approx_distinct_places,
    handover.import_folders,
    handover.export_crawl_files,
    list_repair.url_list_gaps,
    list_repair.url_list_repair,
    listing.collect_url_list,
    listing.listing_links,
    listing.pagination_state,
    listing.crawl_walk,
    listing.crawl_totals,
    listing.page_changes,
    market.city_summary,
    market.category_stats,
    market.top_places,
    markup_reports.meta_tag_report,
    markup_reports.meta_tag_inventory,
    markup_reports.selector_drift,
    markup_reports.markup_census,
    markup_reports.selector_repair,
    metadata.metadata_json_load,
    metadata.metadata_upsert,
    metadata.metadata_rebuild,
    node_store.html_nodes,
    node_store.stored_node_search,
    numbered_pages.fetch_numbered_pages,
    page_fields.title_name_address,
    page_fields.description_facts,
    page_fields.og_facts,
    page_fields.place_facts,
    page_fields.body_address_schedule,
    page_fields.body_rating_price,
    page_fields.declared_fields_any_site,
    page_store.bucket_saved_pages,
    place_graph.place_redirects,
    place_graph.place_networks,
    place_graph.link_discovery_depth,
    place_graph.place_link_rank,
    place_graph.similar_places,
    place_graph.place_master_merged,
    places.place_master_upsert,
    places.place_history,
    places.place_coordinates,
    places.opening_hours,
    places.crawl_diff,
    places.contact_directory,
    places.review_growth,
    probes.probe_page_count,
    probes.probe_param_paging,
    probes.paging_method_check,
    quality.parse_summary,
    quality.first_errors,
    quality.catalogue_completeness,
    quality.catalogue_preview,
    quality.page_validation,
    quality.parser_agreement,
    quality.fact_conflicts,
    refresh.catalogue_refresh,
    result_pages.stream_stall_alerts,
    result_pages.stream_new_places,
    saved_pages.stream_catalogue,
    saved_pages.stream_rating_changes,
    searches.crawl_yield_alerts,
    searches.listing_rank_moves,
    searches.search_overlap,
    segments.place_segments,
    selector_search.css_selector_search,
    timetables.weekly_timetables,
    timetables.open_places_by_hour,
    timetables.hours_changes,
    url_lists.url_list_load,
    url_lists.resume_download,
    url_lists.merged_url_list,
    url_lists.refresh_url_list,
    url_lists.frequent_listed_places,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
