"""Column expressions shared by the operators."""

from cyberpulse.functions.columns import (
    clean_country, duration_micros, grid_cell_lat, grid_cell_lon, cell_label, interval_end,
    interval_start, line_field, location_key, parse_grid_cell, tick_millis, tick_text,
    tokenize,
)
