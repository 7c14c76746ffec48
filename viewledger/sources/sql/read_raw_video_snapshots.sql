WITH {{current_files}},
{{sound_videos}}
SELECT * FROM sound_videos
