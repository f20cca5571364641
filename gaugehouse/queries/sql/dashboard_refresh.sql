-- board_slices := one_board_slice
SELECT * EXCLUDE (region) FROM kpi_board_by_region
