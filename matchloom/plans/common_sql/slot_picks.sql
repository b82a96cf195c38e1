-- The picks that fill a slot.
-- uses: picks
SELECT *, position AS role FROM picks WHERE position IN ('top', 'jungle', 'mid', 'adc', 'support')
