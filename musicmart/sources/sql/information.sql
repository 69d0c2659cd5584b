SELECT DISTINCT track_id, listeners, length, page_url, introduction FROM {valid_information}
