"""Building blocks: projections, labels, counts, top-k, joins and graph steps."""
