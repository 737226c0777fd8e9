-- The feed's keys that have a store column.
SELECT ['service_request_id', 'requested_datetime', 'closed_date', 'updated_datetime', 'status_description',
        'status_notes', 'agency_responsible', 'service_name', 'service_subtype', 'service_details', 'address',
        'supervisor_district', 'neighborhoods_boundaries', 'police_district', 'lat', 'long', 'source', 'BOS_2012',
        'street', 'analysis_neighborhood', 'point', 'point_geom', 'data_as_of', 'data_loaded_at', 'media_url']
