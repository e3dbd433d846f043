CASE WHEN length(trimmed($1)) = 2 THEN upper(trimmed($1))
     ELSE MAP {'ALDMERE': 'AD', 'BRENMARK': 'BK', 'CORVATH': 'CV', 'NEW DALRETH': 'DR',
               'ELVASK': 'EV', 'GORLUND': 'GL', 'JORSEL': 'JS', 'QUENTHAM': 'QT'}[upper(trimmed($1))] END
