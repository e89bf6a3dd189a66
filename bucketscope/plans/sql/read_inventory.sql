-- uses: _inventory_rows
SELECT * FROM inventory_rows
