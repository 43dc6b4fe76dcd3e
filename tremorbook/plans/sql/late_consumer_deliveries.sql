-- However a snapshot is divided, its consumer holds what a connector that starts then would give.
SELECT * EXCLUDE (connector) FROM connector_deliveries WHERE connector = 'second'
