SELECT source_file, shared_request_flag, shared_match_flag, access_a_ride_flag, wav_request_flag, wav_match_flag
FROM filled
