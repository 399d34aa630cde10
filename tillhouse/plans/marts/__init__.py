"""The three data marts, their refresh logic and the dashboard built on them."""
