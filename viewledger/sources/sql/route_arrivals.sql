WITH {{announcements}}
SELECT notification_id, record_no, object_key, dataset, crawler FROM announcements
