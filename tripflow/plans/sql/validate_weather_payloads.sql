-- Each payload's status and, if it is sound, its span.
SELECT payload_id, status, len(sound_times) AS readings,
       list_min(sound_times) AS first_time, list_max(sound_times) AS last_time
FROM (SELECT *, if(status = 'sound', times, NULL) AS sound_times FROM $parsed_payloads)
