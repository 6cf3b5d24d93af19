-- drop_notes
SELECT * EXCLUDE (segment_note_c3) FROM submission_export
