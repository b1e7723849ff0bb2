"""DataFrame-to-DataFrame operators: filters, projections, counts, ticks,
windows, activity tracking and spatial statistics."""
