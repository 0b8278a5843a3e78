SELECT total_patents, total_inventors, total_companies FROM totals
