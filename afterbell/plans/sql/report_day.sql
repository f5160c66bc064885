-- The trading day that the default report describes.
SELECT max(date) AS as_of FROM prices WHERE date <= DATE '2026-06-14'
