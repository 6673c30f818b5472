"""Reports over the trip fact table and the runnable jobs that compose every stage."""
