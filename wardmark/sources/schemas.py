"""Explicit schemas for the input tables. Schema inference is never used."""

RINGS_TYPE = "array<array<struct<x: double, y: double>>>"
GEOMETRY_SCHEMA = f"crs string, rings {RINGS_TYPE}"

TAG_COLUMNS = ["sr_number", "type", "geoid"]
DISTRICT_COLUMNS = ["type", "geoid"]
TAGS_SCHEMA = "sr_number string, type string, geoid string"

REQUESTS_SCHEMA = """
    sr_number string, created_date timestamp_ntz, closed_date timestamp_ntz, agency string,
    customer_ct string, customer_descriptor string, location_type string, incident_zip string,
    incident_address string, incident_city string, status string, due_date timestamp_ntz,
    last_resolution_action string, resolution_desc string, last_res_action_date timestamp_ntz,
    community_board string, borough string, intake_channel string, lat double, lon double,
    customer_first string, customer_last string, customer_email string, caller_comments string,
    subway_line string, subway_entrance string, subway_direction string,
    subway_station_location string, sanitation_district string, sanitation_section string,
    bin double, bbl string
"""

CHANGES_SCHEMA = """
    change_id bigint, sr_number string, op string, changed_at timestamp_ntz,
    received_at timestamp_ntz, created_date timestamp_ntz, closed_date timestamp_ntz,
    lat double, lon double
"""

TABLE_SCHEMAS = {
    "service_requests": REQUESTS_SCHEMA,
    "request_changes": CHANGES_SCHEMA,
    "district_tags": TAGS_SCHEMA,
    "staged_tags": f"{TAGS_SCHEMA}, run_id bigint, staged_at timestamp_ntz",
    "layer_bid": (
        "bidid bigint, bid string, shape_area double, shape_len double, borough string, "
        f"created string, modified string, {GEOMETRY_SCHEMA}"
    ),
    "layer_cbd": (
        "cartodb_id bigint, sdname string, sdlbl string, shape_leng double, shape_area double, "
        f"keep string, {GEOMETRY_SCHEMA}"
    ),
    "layer_cd": f"boro_cd double, shape_area double, shape_leng double, {GEOMETRY_SCHEMA}",
    "layer_pd": f"precinct double, shape_area double, shape_leng double, {GEOMETRY_SCHEMA}",
    "layer_ebc": f"objectid bigint, {GEOMETRY_SCHEMA}",
    "layer_lots": f"bbl string, shape_area double, shape_leng double, {GEOMETRY_SCHEMA}",
    "boundary_files": "file_path string, content binary",
    "repair_files": "file_name string, content string",
}
