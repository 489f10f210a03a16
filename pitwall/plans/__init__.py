"""Jobs over the racing feeds: processed state, stored layers, reports and checks."""
