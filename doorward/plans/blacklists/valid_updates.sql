-- The blacklist updates that can be applied.
SELECT update_id, ip, op, make_timestamp(epoch_us(effective_at)) AS effective_at
FROM blacklist_updates
WHERE ip IS NOT NULL AND effective_at IS NOT NULL AND op IN ('add', 'remove')
