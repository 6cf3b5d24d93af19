-- scan_segmentation
SELECT * FROM respondents
