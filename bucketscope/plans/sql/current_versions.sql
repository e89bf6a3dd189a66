-- uses: _inventory_rows
SELECT * FROM current_rows
