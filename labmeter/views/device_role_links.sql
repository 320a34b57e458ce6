-- Each role of each device once.
SELECT DISTINCT d.fqdn, d.name AS handset_id, l.id AS label_id, l.name AS label
FROM devices d
JOIN memberships m ON m.fqdn = d.fqdn AND m.handset_id = d.id
JOIN access_labels l ON l.fqdn = m.fqdn AND l.id = m.label_id AND l.kind = 'role'
