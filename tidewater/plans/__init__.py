"""Query plans over the warehouse tables: fleet cards, dashboards, audits, health, ingest."""
